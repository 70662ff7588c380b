"""Check on synthetic alignments that depth deltas are pre-aggregated at pileups and shuffled only once."""

from strandloom.operators.coverage import base_coverage
from tests.comparing import assert_same_rows
from tests.shuffles import shuffled


def test_base_coverage_shuffles_each_depth_delta_once(spark, table):
    node_ids = range(1, 501)
    rows = [("s", node, 2, 7) for node in node_ids] + [("s", 1, 5, 9)] * 3000
    steps_df = table(
        rows, "sample_id string, node_id bigint, node_start int, node_end int"
    )
    expected_pileup = [("s", 1, 2, 5, 1), ("s", 1, 5, 7, 3001), ("s", 1, 7, 9, 3000)]
    with shuffled(spark) as metrics:
        assert_same_rows(
            base_coverage(steps_df),
            expected_pileup + [("s", node, 2, 7, 1) for node in node_ids[1:]],
        )
    assert metrics.n_rows < 3 * len(node_ids)
