"""Connected components of small graphs whose components are known."""

from booking_analytics.operators import components


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (200, 199)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 31)}, **{100 + i: 100 for i in range(40)}, 199: 199, 200: 199}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    save = components.saved
    monkeypatch.setattr(components, "saved", lambda df, name: written.append(name) or save(df, name))
    found = components.connected_components(spark.createDataFrame([(i, i + 1) for i in range(63)], "a long, b long")).collect()
    assert {r.component for r in found} == {0} and len(found) == 64 and written.count("pointers") <= 12
