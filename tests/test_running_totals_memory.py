"""Check that a task computing running totals buffers its rows only once."""

import re

from strandloom.operators.ordered import running_totals
from tests.comparing import assert_same_rows
from tests.shuffles import without_broadcasts


def test_running_totals_join_adds_no_extra_input_sort(spark, table, capsys):
    steps_df = table(
        [("p", pos) for pos in range(0, 50_000, 1000)], "path string, start_pos bigint"
    )
    with without_broadcasts(spark):
        numbered_df = running_totals(steps_df, ["path"], "start_pos", {"step_no": "1"})
        numbered_df.explain()
        assert_same_rows(
            numbered_df, [("p", 1000 * step_no, step_no) for step_no in range(50)]
        )
    # Expect one sort of the input rows and two sorts of the per-bucket sums.
    assert len(re.findall(r"\bSort \[", capsys.readouterr().out)) == 3
