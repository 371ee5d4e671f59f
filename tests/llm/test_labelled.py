"""Rows are narrowed to those with a known id before they are joined."""

from __future__ import annotations

import contextlib
import io

from tripyard.llm.labelled import keep_possible


def test_known_ids_stay_and_no_python_worker_is_needed(spark):
    rows = spark.createDataFrame([(i,) for i in range(-500, 500)] + [(None,)], "doc_id bigint")
    ids = spark.createDataFrame([(i,) for i in range(-500, 500, 7)] * 2, "doc_id bigint")
    kept = keep_possible(rows, ids, "doc_id")
    found = [r.doc_id for r in kept.collect()]
    assert len(found) == len(set(found)) and set(range(-500, 500, 7)) <= set(found)
    assert len(found) < 200
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        kept.explain()
    assert "Python" not in plan.getvalue()
