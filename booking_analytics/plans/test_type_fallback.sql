-- Catalogue type: the lab's type when titled, else the master's type.
SELECT id, CASE WHEN title IS NULL THEN master_type ELSE type END AS test_type FROM lab_tests
