"""Exported shards whose headers differ; all records are made up for the test."""

import os

import pytest

from bibmatch.sources import files, sinks


def test_shards_bind_columns_by_header(spark, scratch):
    shards = {"a.csv": ',pkey,pauthor,ptitle\n1,k1,Ann,"two\nlines"\n', "b.csv": ",ptitle,pkey\n2,Title,k2\n"}
    for name, text in shards.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = {r.original_id: (r.pkey, r.pauthor, r.ptitle) for r in files.scan_records(spark, scratch).collect()}
    assert rows == {"1": ("k1", "Ann", "two\nlines"), "2": ("k2", None, "Title")}


@pytest.mark.parametrize("ids", [["1", "1"], ["1", "x"], ["12\n", "2"]])
def test_positional_lines_refuse_bad_ids(spark, ids):
    with pytest.raises(ValueError):
        sinks.submission_lines(spark.createDataFrame([(i, 1.0) for i in ids], "input_id string, prediction double"))
