-- Catalogue display name: title, else the master's name.
SELECT id, coalesce(title, master_name) AS test_name FROM lab_tests
