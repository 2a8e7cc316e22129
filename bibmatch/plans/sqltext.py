"""DuckDB expressions used to state what the record jobs compute.

The SQL statements of the jobs' results (the ``*_SQL`` constants beside each
job) are built from these helpers.  They run over the same tables registered
as views under their names and serve as independent checks of the DataFrame
code.
"""

from __future__ import annotations

from ..functions.numbers import DECIMAL_PATTERN
from ..operators.cleaning import TYPE_BY_MAX_LENGTH

RECORD_COLUMNS = [
    "original_id", "pkey", "pauthor", "ptitle", "pyear", "peditor", "paddress", "ppublisher",
    "pseries", "pid", "partition", "pbooktitlefull_id", "pbooktitle_id", "pjournalfull_id",
    "pjournal_id", "ptype_id", "shard", "loaded_at",
]

CLEAN_COLUMNS = [
    "original_id", "pkey", "pauthor", "ptitle", "pyear", "peditor", "paddress", "ppublisher",
    "pseries", "pid", "partition", "book_title_full", "book_title", "journal_full", "journal",
    "source_type", "shard", "loaded_at",
]

# (lookup view, record id column, name column)
LOOKUP_VIEWS = [
    ("booktitle_full_names", "pbooktitlefull_id", "book_title_full"),
    ("booktitle_names", "pbooktitle_id", "book_title"),
    ("journal_full_names", "pjournalfull_id", "journal_full"),
    ("journal_names", "pjournal_id", "journal"),
    ("type_names", "ptype_id", "source_type"),
]

_PATTERN = DECIMAL_PATTERN.strip("^$")


def dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{_PATTERN}') THEN TRY_CAST(trim({x}) AS DECIMAL(38,18)) END)"


def whole(x: str) -> str:
    d = dec(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def clean_year(x: str) -> str:
    return f"TRY_CAST(ceil(abs({dec(x)})) AS BIGINT)"


def positive_year(x: str) -> str:
    return f"CAST(abs({dec(x)}) AS DOUBLE)"


def norm(x: str) -> str:
    return f"trim(lower(regexp_replace({x}, '[^a-zA-Z]+', ' ', 'g')))"


def bucket(x: str) -> str:
    whens = " ".join(f"WHEN length({x}) <= {n} THEN '{name}'" for n, name in TYPE_BY_MAX_LENGTH)
    return f"(CASE {whens} ELSE {x} END)"


def swap_rule(a: str = "pauthor", t: str = "ptitle") -> str:
    return f"(contains({t}, '|') OR (NOT contains({a}, '|') AND length({a}) > length({t})))"


def token_rule(t: str = "ptitle") -> str:
    return f"(contains({t}, '|') OR len(regexp_extract_all({t}, '[^ \\t\\n\\r\\f\\x0B]+')) < 5)"


def label(x: str = "label") -> str:
    return f"CAST({x} = 'True' AS INTEGER)"


def input_id(x: str = "input_id") -> str:
    return f"TRY_CAST(trim({x}) AS BIGINT)"


def clean_title(x: str) -> str:
    t = f"lower({x})"
    t = f"regexp_replace({t}, '[(\\[][^\\n]*?[)\\]]', '', 'g')"
    t = f"replace({t}, '''s', ' ')"
    t = f"replace({t}, '-', ' ')"
    t = f"regexp_replace({t}, '[^a-zA-Z0-9 ]', '', 'g')"
    t = f"regexp_replace({t}, ' +', ' ', 'g')"
    return f"trim({t})"


def resolved_records(source: str = "pubs") -> str:
    """Records with the five id columns replaced by raw lookup names."""
    joins = []
    names = {}
    for i, (view, id_col, name_col) in enumerate(LOOKUP_VIEWS):
        joins.append(f"LEFT JOIN {view} l{i} ON l{i}.id = {whole('p.' + id_col)}")
        names[name_col] = f"l{i}.name AS {name_col}"
    cols = [names.get(c, f"p.{c}") for c in CLEAN_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {source} p " + " ".join(joins)


def cleaned_records(source: str = "pubs") -> str:
    """Records after lookup resolution, year cleaning, swap repair,
    normalisation and type bucketing."""
    exprs = {
        "pauthor": norm("CASE WHEN _sw THEN ptitle ELSE pauthor END"),
        "ptitle": norm("CASE WHEN _sw THEN pauthor ELSE ptitle END"),
        "pyear": clean_year("pyear"),
        "peditor": norm("peditor"),
        "book_title_full": norm("book_title_full"),
        "book_title": norm("book_title"),
        "journal_full": norm("journal_full"),
        "journal": norm("journal"),
        "source_type": bucket(norm("source_type")),
    }
    cols = [f"{exprs[c]} AS {c}" if c in exprs else c for c in CLEAN_COLUMNS]
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT *, {swap_rule()} AS _sw "
        f"FROM ({resolved_records(source)}))"
    )


def wide_pairs(pairs: str, records: str, pair_cols: list[str], how: str = "LEFT") -> str:
    """Pairs with both cleaned records attached (``_x`` for key1, ``_y`` for
    key2); ``pair_cols`` lists the pair table's columns in table order."""
    side = [c for c in CLEAN_COLUMNS if c != "pkey"]
    xs = [f"x.{c} AS {c}_x" for c in side]
    ys = [f"y.{c} AS {c}_y" for c in side]
    head = [f"{input_id('t.input_id')} AS input_id" if c == "input_id" else f"t.{c}" for c in pair_cols]
    return (
        f"SELECT {', '.join(head + xs + ys)} FROM {pairs} t "
        f"{how} JOIN ({records}) x ON x.pkey = t.key1 {how} JOIN ({records}) y ON y.pkey = t.key2"
    )
