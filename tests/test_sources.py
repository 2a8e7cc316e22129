import json
import os

from bibmatch.operators.sets import union_shards
from bibmatch.sources import files, sinks


def test_csv_doubled_quotes_and_index(spark, scratch):
    path = os.path.join(scratch, "records.csv")
    with open(path, "w") as fh:
        fh.write(',pkey,ptitle\n0,k1,"say ""hi"", ok"\n1,k2,plain\n')
    df = files.scan_records(spark, path)
    assert df.columns == ["original_id", "pkey", "ptitle"]
    assert [r.ptitle for r in df.orderBy("pkey").collect()] == ['say "hi", ok', "plain"]
    pairs_path = os.path.join(scratch, "pairs.csv")
    with open(pairs_path, "w") as fh:
        fh.write(",key1,key2,label\n0,k1,k2,True\n")
    pairs = files.scan_pairs(spark, pairs_path)
    assert pairs.columns == ["input_id", "key1", "key2", "label"]


def test_lookup_layouts(spark, scratch):
    rows_path = os.path.join(scratch, "rows.json")
    with open(rows_path, "w") as fh:
        json.dump([{"id": 0, "name": None}, {"id": 1, "name": "J. Data"}], fh)
    cols_path = os.path.join(scratch, "cols.json")
    with open(cols_path, "w") as fh:
        json.dump({"id": {"0": 5, "1": 6}, "name": {"0": "book", "1": "article"}}, fh)
    a = files.scan_lookup(spark, rows_path)
    b = files.scan_lookup(spark, cols_path)
    assert sorted(map(tuple, a.collect())) == [(0, None), (1, "J. Data")]
    assert sorted(map(tuple, b.collect())) == [(5, "book"), (6, "article")]


def test_submission_round_trip(spark, scratch):
    df = spark.createDataFrame([(str(i), float(i % 3 == 0)) for i in range(50, 0, -1)], "input_id string, prediction double")
    path = os.path.join(scratch, "sub")
    sinks.sink_submission(sinks.submission_lines(df), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    ordered = []
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            ordered += fh.read().split()
    assert ordered == ["True" if i % 3 == 0 else "False" for i in range(1, 51)]
    assert len(lines) == 50


def test_union_shards_by_name(spark):
    a = spark.createDataFrame([("1", "x", "e")], "id string, v string, peditor string")
    b = spark.createDataFrame([("y", "2")], "v string, id string")
    out = union_shards([a, b], ["id", "v", "peditor"]).collect()
    assert [tuple(r) for r in out] == [("1", "x", "e"), ("2", "y", None)]


def test_predictions_plain_numbers(spark, scratch):
    df = spark.createDataFrame([(1, [1.0, -1.0])], "input_id bigint, features array<double>")
    path = os.path.join(scratch, "pred")
    sinks.sink_predictions(df, path)
    back = files.scan_csv_typed(spark, path).first()
    assert back.features == "[1.0,-1.0]"
    assert back.input_id == 1


def test_cleaned_pairs_csv_round_trip(spark, scratch):
    from bibmatch.sources.sinks import sink_cleaned_pairs

    df = spark.createDataFrame([(1, ' a, "b" ', None)], "input_id bigint, ptitle_x string, ptitle_y string")
    path = os.path.join(scratch, "wide")
    sink_cleaned_pairs(df, path, "csv")
    back = files.scan_csv_typed(spark, path).first()
    assert (back.input_id, back.ptitle_x, back.ptitle_y) == (1, ' a, "b" ', None)


def test_main_job_from_exported_files(spark, scratch):
    from bibmatch.plans.experiments import prepare_pairs_from_files

    # Made-up records, pairs and lookups in the exported layouts.
    shards = os.path.join(scratch, "records")
    os.makedirs(shards)
    header = ",pkey,pauthor,ptitle,pyear,peditor,paddress,ppublisher,pseries,pid,partition,"
    header += "pbooktitlefull_id,pbooktitle_id,pjournalfull_id,pjournal_id,ptype_id\n"
    with open(os.path.join(shards, "records-0000.csv"), "w") as fh:
        fh.write(header)
        fh.write('7,conf/a/X1,Graph Mining,Ann Lee|Bo Wu,2019.0,,,,,,1,1,,,,0\n')
        fh.write('7,conf/a/X2,"Graph Minning, revisited",Ann Lee,-2019,,,,,,1,1.0,,,,0\n')
    with open(os.path.join(shards, "records-0001.csv"), "w") as fh:
        fh.write(header)
        fh.write('9,journals/b/Y1,Bo Wu,Joins,n/a,,,,,,2,,,3,x,5\n')
    pairs_path = os.path.join(scratch, "pairs.csv")
    with open(pairs_path, "w") as fh:
        fh.write(",key1,key2,label\n0,conf/a/X1,conf/a/X2,True\n1,conf/a/X1,journals/b/Y1,False\n2,conf/a/X1,nope,False\n")
    paths = {}
    for id_col, content in {
        "pbooktitlefull_id": [{"id": 0, "name": None}, {"id": 1, "name": "Proc. Data"}],
        "pbooktitle_id": [{"id": 1, "name": "Data"}],
        "pjournalfull_id": [{"id": 3, "name": "Journal of Joins"}],
        "pjournal_id": [{"id": 4, "name": "J. Joins"}],
        "ptype_id": {"id": {"0": 0, "1": 5}, "name": {"0": "inprớcéédings", "1": "árticlé"}},
    }.items():
        paths[id_col] = os.path.join(scratch, f"{id_col}.json")
        with open(paths[id_col], "w") as fh:
            json.dump(content, fh)
    feats = prepare_pairs_from_files(spark, shards, paths, pairs_path, os.path.join(scratch, "out")).collect()
    rows = {r.input_id: r for r in feats}
    assert sorted(rows) == [0, 1, 2]
    from bibmatch.functions.similarity import token_set_ratio

    # Both records had author and title exchanged before cleaning.
    assert rows[0].label == 1 and rows[0].book_title_full_engineered == 1
    assert rows[0].ptitle_engineered == token_set_ratio("graph mining", "graph minning revisited")
    assert rows[0].pauthor_engineered == 100
    assert rows[0].pyear_engineered == 0
    assert rows[1].source_type_engineered == -1
    assert rows[2].original_id_engineered == 0
    wide = spark.read.parquet(os.path.join(scratch, "out", "wide_pairs"))
    types = {r.key2: r.source_type_y for r in wide.collect()}
    assert types["journals/b/Y1"] == "article"
    assert wide.filter("key1 = 'conf/a/X1'").first().source_type_x == "incollection"


def test_lookup_layout_detection_pretty_printed(spark, scratch):
    rows_path = os.path.join(scratch, "rows_pretty.json")
    with open(rows_path, "w") as fh:
        fh.write("\n\n  " + json.dumps([{"id": 7, "name": "Seven"}], indent=2))
    cols_path = os.path.join(scratch, "cols_pretty.json")
    with open(cols_path, "w") as fh:
        fh.write("\n" + json.dumps({"id": {"a": 1, "b": 2}, "name": {"a": "x", "b": None}}, indent=2))
    assert sorted(map(tuple, files.scan_lookup(spark, rows_path).collect())) == [(7, "Seven")]
    assert sorted(map(tuple, files.scan_lookup(spark, cols_path).collect())) == [(1, "x"), (2, None)]
