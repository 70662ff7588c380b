"""Check that computing site crossings shuffles each path's visits to boundary nodes only once."""

from strandloom.operators.sites import site_crossings
from tests.comparing import assert_same_rows
from tests.shuffles import shuffled
from tests.small_graph import make_graph


def test_site_crossings_shuffles_boundary_visits_once(spark, table):
    graph = make_graph(
        table, {1: "A", 2: "C", 3: "G"}, {f"g{i}#0#c": ">1>2>3" for i in range(50)}
    )
    schema = "contig string, start_pos bigint, left_node bigint, left_rev boolean, right_node bigint, right_rev boolean"
    sites_df = table([("c", 1, 1, False, 3, False)], schema).hint("broadcast")
    with shuffled(spark) as metrics:
        assert_same_rows(
            site_crossings(sites_df, graph.steps).select("after_step", "before_step"),
            [(0, 2)] * 50,
        )
    assert metrics.n_rows == 2 * 50
