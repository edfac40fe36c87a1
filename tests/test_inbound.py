"""Inbound CSV and JSON-lines parsing, on made-up lines with the dirty cases, and on the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docloom.plans import inbound as plans
from docloom.sources import inbound

UTC = dt.timezone.utc
HEADER = "id,account,time,purchase,flg,score,comment"

# Made-up inbound lines: one file with a byte-order mark and CR endings, every dirty case once.
CSV_LINES = [
    "\ufeff" + HEADER + "\r",
    "1,10,2024-01-02 03:04:05,20240102,1,1.50,plain\r",
    '2,10,2024-01-02 03:04:05,20240102,TRUE,2,"quoted, with ""comma"""',
    "3,10,2024-01-02 03:04:05,20240102,0,3.5,",
    '4,10,2024-01-02 03:04:05,20240102,0,3.5,""',
    "",
    "5,10,2024-01-02 03:04:05,20240102,1,234,56,decimal comma",
    "6,10,2024-02-30 03:04:05,20240230,1,1.0,impossible date",
    "7,10,2024-01-02T03:04:05Z,20240102,1,1.0,iso time",
    "x8,10,2024-01-02 03:04:05,20240102,1,1.0,bad id",
    '9,10,2024-01-02 03:04:05,20240102,1,1.0,"unclosed',
    "10,10,2024-01-02 03:04:05,20240102,yes,1.0,bad flag",
]

JSONL_LINES = [
    '{"id": 1, "account": 2, "time": "2025-01-02 03:04:05", "purchase": 20250102, "flg": true, "score": 1.5, "comment": "a"}',
    '  {"id": 2, "purchase": "2025-01-02", "extra": [1], "comment": null}  \r',
    "",
    '{"id": 3, "account": 2, "time": "2025-01-02',
    "[1, 2]",
    '{"id": "4"}',
    '{"id": 5, "score": "1.5"}',
    '{"id": 6, "comment": "caf\\u00e9 \\ud83d\\ude00"}',
]


def _lines(spark, name, lines, copies=1):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)] * copies
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_rules(spark):
    parsed = inbound.parse_csv(_lines(spark, "inbound/batch_000_00001.csv", CSV_LINES, copies=2))
    good = {r.line_no: r for r in inbound.typed_rows(parsed).collect()}
    bad = {r.line_no for r in inbound.quarantine(parsed).collect()}
    assert sorted(good) == [2, 3, 4, 5]
    assert bad == {7, 8, 9, 10, 11, 12}
    assert good[2].flg is True and good[2].score == 1.5 and good[2].comment == "plain"
    assert good[3].flg is True and good[3].comment == 'quoted, with "comma"'
    assert good[4].comment is None and good[5].comment == ""
    instants = spark.createDataFrame([(1,)], "x int").select(F.unix_seconds(F.lit(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC))))
    want = instants.first()[0]
    got = parsed.filter("line_no = 2").select(F.unix_seconds("time"), F.unix_seconds("purchase")).first()
    assert got[0] == want and got[1] == want - (3 * 3600 + 4 * 60 + 5)


def test_jsonl_rules(spark):
    parsed = inbound.parse_jsonl(_lines(spark, "inbound/batch_000_00002.jsonl", JSONL_LINES))
    good = {r.line_no: r for r in inbound.typed_rows(parsed).collect()}
    bad = {r.line_no for r in inbound.quarantine(parsed).collect()}
    assert sorted(good) == [1, 2, 8]
    assert bad == {4, 5, 6, 7}
    assert good[1].purchase == "20250102" and good[1].time == "2025-01-02 03:04:05"
    assert good[2].purchase == "2025-01-02" and good[2].comment is None and good[2].account is None
    assert good[8].comment == "café 😀"


def test_tables_cover_every_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/record_lines.parquet")
    for suffix, parse in [(".csv", inbound.parse_csv), (".jsonl", inbound.parse_jsonl)]:
        distinct = inbound.distinct_lines(lines, suffix)
        parsed = parse(lines)
        n_valid = parsed.filter("valid").count()
        n_bad = parsed.filter("not valid").count()
        skipped = distinct.count() - parsed.count()
        if suffix == ".csv":
            headers = distinct.filter("line_no = 1").count()
            blanks = distinct.filter("line_no > 1").filter(F.regexp_replace("line", r"\r\z", "") == "").count()
            assert skipped == headers + blanks
        assert n_valid + n_bad + skipped == distinct.count()
        assert parsed.select("file_name", "line_no").distinct().count() == parsed.count()


def test_repeated_files(spark, sf001):
    out = plans.repeated_file_deliveries(spark, sf001).collect()
    assert out and all(r.copies > 1 for r in out)


def _split_csv(line: str):
    """Fields of one CSV line by the rules, or None when quotes are unbalanced or stray."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(line[i])
                i += 1
            fields.append("".join(value))
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] or None)
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def test_random_last_fields_match_the_rules(spark):
    import random

    rng = random.Random(11)
    alphabet = ['a', 'b', ',', '"', ' ', 'é', '😀', '""']
    lines = []
    for k in range(400):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
        if rng.random() < 0.5:
            text = '"' + text + '"'
        lines.append(f"{k},10,2024-01-02 03:04:05,20240102,1,1.5,{text}")
    parsed = inbound.parse_csv(_lines(spark, "inbound/random.csv", [HEADER] + lines))
    got = {r.line_no: (r.valid, r.comment) for r in parsed.collect()}
    for k, line in enumerate(lines):
        fields = _split_csv(line)
        ok = fields is not None and len(fields) == 7
        assert got[k + 2][0] == ok, line
        if ok:
            assert got[k + 2][1] == fields[6], line


def test_random_json_lines_match_the_rules(spark):
    import json
    import random

    rng = random.Random(5)
    samples = {"int": 12, "float": 1.5, "str": "2025-01-02", "bool": True, "null": None, "list": [1], "obj": {"a": 1}}
    wanted = {"id": "int", "account": "int", "time": "str", "purchase": ("str", "int"), "flg": "bool",
              "score": ("int", "float"), "comment": "str"}
    lines, expected = [], []
    for _ in range(300):
        obj, ok = {}, True
        for key, kinds in wanted.items():
            kind = rng.choice(list(samples) + ["missing"])
            if kind == "missing":
                continue
            obj[key] = samples[kind]
            allowed = kinds if isinstance(kinds, tuple) else (kinds,)
            if kind not in allowed and kind != "null":
                ok = False
        if rng.random() < 0.2:
            obj["extra"] = [1, {"x": None}]
        lines.append(json.dumps(obj))
        expected.append(ok)
    parsed = inbound.parse_jsonl(_lines(spark, "inbound/random.jsonl", lines))
    got = {r.line_no: r for r in parsed.collect()}
    for k, (line, ok) in enumerate(zip(lines, expected)):
        row = got[k + 1]
        assert row.valid == ok, line
        if ok:
            obj = json.loads(line)
            assert row.id == obj.get("id") and row.comment == obj.get("comment") and row.flg == obj.get("flg")
            purchase = obj.get("purchase")
            assert row.purchase == (None if purchase is None else str(purchase))


def test_short_lines_empty_first_fields_and_trailing_returns(spark):
    lines = ["header", "1,2", ",5,,,,,x", '1,2,,,,,"x"\r\r', '1,2,,,,,"x"\r', "1,2,,,,,a,b", ",,,,,,"]
    rows = inbound.parse_csv(_lines(spark, "a.csv", lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.valid, r.id, r.account, r.comment) for r in rows if r.valid] == [
        (3, True, None, 5, "x"), (5, True, 1, 2, "x"), (7, True, None, None, None),
    ]


def test_other_keys_may_repeat(spark):
    lines = ['{"id":1,"zz":1,"zz":2}', '{"id":1,"q":{"a":1,"a":2}}', '{"id":1} x', "[1]"]
    rows = inbound.parse_jsonl(_lines(spark, "a.jsonl", lines)).orderBy("line_no").collect()
    assert [(r.valid, r.id) for r in rows] == [(True, 1), (True, 1), (False, None), (False, None)]


def test_fault_counts_add_up_to_the_quarantines(spark, sf001):
    summary = plans.quarantine_summary(spark, sf001).collect()
    assert sum(r.n_lines for r in summary) == plans.csv_quarantine(spark, sf001).count() + plans.jsonl_quarantine(spark, sf001).count()
    assert {r.reason for r in summary} <= {"quotes", "field_count", "value", "malformed", "not_object"}
    assert all(r.n_lines <= r.data_lines for r in summary)


def test_odd_json_lines_keep_their_values(spark):
    """Valid lines that the JVM's parser refuses: repeated keys, halves of surrogate pairs, deep nesting, long numbers."""
    deep, long = "[" * 1100 + "]" * 1100, "7" * 1200
    lines = ['{"id":1,"x":1,"x":"\\ud800"}', f'{{"id":2,"x":{deep}}}', f'{{"id":3,"x":{long}}}', '{"id":0,"id":4,"comment":"é"}',
             f'{{"id":5,"comment":{deep}}}', f"[{long}]", '{"id":7,"x":', f'{{"id":{long}}}', '{"id":8,"y":{"id":9},"id":8}']
    rows = spark.createDataFrame([("inbound/a.jsonl", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in inbound.parse_jsonl(rows).collect()}
    assert {k: r.id for k, r in parsed.items() if r.valid} == {0: 1, 1: 2, 2: 3, 3: 4, 8: 8}
    assert parsed[3].comment == "é"
    assert {k: r.reason for k, r in parsed.items() if not r.valid and k != 7} == {4: "comment is not a string", 5: "not a JSON object", 6: "not one valid JSON value"}
