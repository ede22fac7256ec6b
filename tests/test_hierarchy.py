from tidemark.operators.reporting import place_hierarchy_depth


def test_a_long_chain_keeps_its_depths_and_a_cycle_has_none(spark):
    edges = [(f"c{i}", f"c{i - 1}") for i in range(1, 71)] + [("x", "y"), ("y", "x"), ("z", "x")]
    facts = spark.createDataFrame(edges, "area_code string, parent_code string")
    got = {r.area_code: (r.depth, r.root_code) for r in place_hierarchy_depth(facts).collect()}
    assert got == {f"c{i}": (i, "c0") for i in range(71)} | dict.fromkeys("xyz", (None, None))
