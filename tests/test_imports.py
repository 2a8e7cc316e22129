"""Exported files with differing headers and awkward values, all made up here."""

import json
import os

from bibmatch.plans import imports
from bibmatch.sources import files
from bibmatch.sources.tables import LOOKUPS, read_table


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_values_survive_and_bind_by_header(spark, scratch):
    write(f"{scratch}/records/records 1+a%.csv", ',pkey,ptitle,peditor\n1,a,"x, ""y""\nz \\",\n2,b," pad ",""\n')
    write(f"{scratch}/records/records-2.csv/part-0.csv", "ptitle,,pkey\nTwo,3,c\n")
    write(f"{scratch}/records/records-2.csv/part-1.csv", "ptitle,,pkey\nThree,4,d\n")
    write(f"{scratch}/pairs/test.csv", "key2,key1,\nb,a,7\n")
    write(f"{scratch}/pairs/train.csv", ",key1,key2,label\n1,a,b,True\n2,,c,False\n")
    for k, name in enumerate(LOOKUPS):
        rows = [{"id": 1, "name": "One"}, {"id": 2, "name": None}]
        by_row = {field: {str(i): r[field] for i, r in enumerate(rows)} for field in ("id", "name")}
        write(f"{scratch}/lookups/{name}.json", json.dumps(by_row if k % 2 else rows))
    out = os.path.join(scratch, "tables")
    rows = imports.import_exported_files(spark, scratch, out).orderBy("original_id").collect()
    assert [(r.original_id, r.pkey, r.ptitle, r.peditor, r.pyear, r.shard) for r in rows] == [
        ("1", "a", 'x, "y"\nz \\', None, None, "records 1+a%.csv"), ("2", "b", " pad ", None, None, "records 1+a%.csv"),
        ("3", "c", "Two", None, None, "records-2.csv"), ("4", "d", "Three", None, None, "records-2.csv"),
    ]
    assert len({(r.shard, r.loaded_at) for r in rows}) == 2
    assert [tuple(r) for r in read_table(spark, out, "train_pairs").orderBy("input_id").collect()] == [("1", "a", "b", "True"), ("2", None, "c", "False")]
    assert [tuple(r) for r in read_table(spark, out, "hidden_pairs").collect()] == [("7", "test", "a", "b")]
    for name in LOOKUPS:
        assert sorted(map(tuple, read_table(spark, out, name).collect())) == [(1, "One"), (2, None)]


def test_the_number_of_jobs_does_not_grow_with_the_files(spark, scratch):
    started = []
    for n in (2, 30):
        for k in range(n):
            write(f"{scratch}/{n}/r {k}.csv", f",pkey,ptitle\n{k},a{k},x\n" if k % 2 else f"ptitle,pkey,\nx,a{k},{k}\n")
        spark.sparkContext.setJobGroup(f"scan {n}", "reads exported shards")
        assert files.scan_records(spark, f"{scratch}/{n}").filter("ptitle = 'x'").count() == n
        started.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"scan {n}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started[1] <= started[0] + 2
