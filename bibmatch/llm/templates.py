"""Removal of lines that recur across documents, by their template.

A fixed-depth tree sorts lines by their number of words and their leading words;
fields that vary from copy to copy (numbers, dates, addresses, codes) are
generalised, so "Page 3 of 12" and "Page 4 of 12" are one template.  So are the
word positions in which a line differs from one that several documents share, as
long as most words are equal.  Similar short lines of which each is in one
document only are content, such as "She was born in Rome" and "She was born in Oslo"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

FIELD = r"(?<!\S)[^\s\d@]*+[\d@]\S*+"  # a word with a digit or an at sign varies
UNEVEN = r"\s\s|[^\S ]|^ | $"  # white space other than single blanks between words
LEADING = 3
VARYING = 0.3  # the share of words in which lines of one template may differ
LONG = 50  # no line of so many words recurs by chance, so two documents are enough
SHORT_DOCUMENTS = 10  # a short line recurs from so many documents on
PLACE = ["words", "leading", "rest"]


def generalised(line: Column) -> Column:
    """The line in lower case with single blanks and ``*`` for each varying word.
    Most lines need neither replacement, and a search costs less than one."""
    even = F.when(line.rlike(UNEVEN), F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line)
    return F.lower(F.when(line.rlike(r"[\d@]"), F.regexp_replace(even, FIELD, "*")).otherwise(even))


def leaf(general: Column) -> Column:
    """The place of a generalised line in the tree: its number of words, its
    leading words and a digest of the whole; also its number of words that do
    not vary."""
    words = F.length(general) - F.length(F.replace(general, F.lit(" "), F.lit(""))) + 1
    fixed = F.when(general.contains("*"), F.size(F.filter(F.split(general, " "), lambda w: w != "*"))).otherwise(words)
    return F.struct(words.alias("words"), fixed.alias("fixed"), F.xxhash64(F.substring_index(general, " ", LEADING)).alias("leading"), F.unhex(F.md5(general)).alias("rest"))


def wordings(docs: DataFrame, seen: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Each line of ``seen`` that shares most words with a commoner line of the same
    word count and leading words; ``template`` is the digest of that line.  Unless
    it is long, the commoner line is one that several documents share.

    Lines that differ in at most ``k`` words are equal in one of ``k + 1``
    stretches.  Each line is first compared with the commonest one of each of its
    stretches, which settles most of them.  Where that one is too different, the
    line is compared with all rarer ones of the stretch that could still be its
    template."""
    spark = docs.sparkSession
    tree = seen.filter(F.col("words") >= words)
    shared = tree.groupBy("words", "leading").agg(F.count(F.lit(1)).alias("lines"), F.max("n").alias("most"))
    shared = shared.filter((F.col("lines") > 1) & ((F.col("most") > 1) | (F.col("words") >= LONG))).select("words", "leading")
    # The words of these lines are read again from the first document of each.
    wanted = tree.join(shared, ["words", "leading"]).groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct("at", "n", *PLACE)).alias("wanted"))
    texts = docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines")).join(wanted, "id")
    found = texts.select(F.explode(F.transform("wanted", lambda w: F.struct(w.alias("form"), F.split(generalised(F.get("lines", w["at"])), " ").alias("parts")))).alias("line"))
    forms = materialize(found.select("line.form.*", "line.parts").drop("at"), new_run_dir(spark, "line-wordings"))

    changes = F.floor(F.col("words") * VARYING).cast("int")
    edge = lambda i: (F.floor(i * (F.col("words") - LEADING) / (changes + 1)) + LEADING + 1).cast("int")
    stretches = F.transform(F.sequence(F.lit(0), changes), lambda i: F.xxhash64(i, F.slice("parts", edge(i), edge(i + 1) - edge(i))))
    stretches = forms.select("n", *PLACE, F.explode(stretches).alias("stretch"))
    key = ["words", "leading", "stretch"]
    own, leads = F.struct("n", "rest"), (F.col("n") > 1) | (F.col("words") >= LONG)
    commonest = stretches.groupBy(*key).agg(F.max(own).alias("top"), F.count(F.lit(1)).alias("lines")).filter((F.col("lines") > 1) & ((F.col("top.n") > 1) | (F.col("words") >= LONG))).drop("lines")
    tops = stretches.join(commonest, key).filter("rest <> top.rest")

    def near(pairs: DataFrame) -> DataFrame:
        other = forms.select("words", "leading", own.alias("top"), F.col("parts").alias("others"))
        pairs = pairs.select(*PLACE, "top").distinct().join(forms.drop("n"), PLACE).join(other, ["words", "leading", "top"])
        differ = F.size(F.filter(F.zip_with("parts", "others", lambda a, b: a != b), lambda x: x))
        return pairs.filter(differ <= changes).select(*PLACE, "top")

    settled = materialize(near(tops), new_run_dir(spark, "near-wordings"))
    best = settled.groupBy(*PLACE).agg(F.max("top").alias("best"))
    unsettled = tops.join(settled, [*PLACE, "top"], "left_anti").join(best, PLACE, "left")
    rarer = stretches.filter(leads).select(*key, own.alias("rarer"))
    further = unsettled.join(rarer, key).filter((F.col("rarer") < F.col("top")) & (F.col("rarer") > F.coalesce("best", own)))
    found = settled.unionByName(near(further.select(*PLACE, F.col("rarer").alias("top"))))
    return found.groupBy(*PLACE).agg(F.max("top")["rest"].alias("template"))


def drop_recurring_lines(docs: DataFrame, documents: int = 3, words: int = 5, short_documents: int = SHORT_DOCUMENTS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose template occurs in at least
    ``documents`` documents; of the documents with its commonest wording, the
    one with the smallest id keeps its copy.

    Long lines recur from two documents on.  Lines of under ``words`` words meet
    by chance, so they recur only from ``short_documents`` documents on, and lines
    with fewer than two fixed words (braces, list items, numbers) always stay.

    Rows without id or text stay as they are; rows that repeat an id count as
    one document; all columns are kept."""
    spark = docs.sparkSession
    # Nested transforms compute each line's general form once.
    leaves = F.transform(F.transform(F.split(text_col, "\n"), generalised), leaf)
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(leaves).alias("at", "leaf")).filter("id is not null")
    lines = lines.select("id", "at", "leaf.*").filter((F.col("words") >= words) | (F.col("fixed") > 1)).drop("fixed")
    lines = materialize(lines, new_run_dir(spark, "lines"))
    short = max(documents, short_documents)
    enough = F.col("n") >= F.when(F.col("words") < words, short).when(F.col("words") < LONG, documents).otherwise(min(documents, 2))
    # One row per document and line, so that a document counts once.
    seen = lines.groupBy("id", *PLACE).agg(F.min("at").alias("at")).groupBy(*PLACE)
    seen = seen.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("where")).select(*PLACE, "n", "where.at", F.col("where.id").alias("first"))
    seen = materialize(seen, new_run_dir(spark, "distinct-lines"))
    alike = materialize(wordings(docs, seen, words, id_col, text_col), new_run_dir(spark, "line-variants"))
    # A template's documents are those of its commonest wording and of all others.
    own = alike.select("words", "leading", F.col("template").alias("rest"), "template").distinct()
    members = alike.unionByName(own)
    template = ["words", "leading", "template"]
    counts = lines.join(members, PLACE).select("id", *template).distinct().groupBy(*template).agg(F.count(F.lit(1)).alias("n"))
    kept_by = seen.select("words", "leading", F.col("rest").alias("template"), "first")
    merged = members.join(counts.filter(enough), template).join(kept_by, template).select(*PLACE, (F.col("rest") != F.col("template")).alias("variant"), "first")
    recurring = seen.filter(enough).select(*PLACE, F.lit(False).alias("variant"), "first").unionByName(merged)
    # A variant gives way to the template's commonest wording, even if it recurs itself.
    recurring = recurring.groupBy(*PLACE).agg(F.max(F.struct("variant", "first"))["first"].alias("first"))
    recurring = materialize(recurring, new_run_dir(spark, "line-templates"))
    dropped = lines.join(recurring, PLACE).filter("id <> first").groupBy("id").agg(F.collect_set("at").alias("drops"))
    dropped = materialize(dropped, new_run_dir(spark, "dropped-lines"))
    # Most documents share some line, so ``dropped`` grows with them: never broadcast.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id")).join(dropped.hint("merge"), "id", "left")
    text = F.col(f"row.`{text_col}`")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("drops", at)), "\n")
    changed = F.when(F.col("drops").isNull(), text).otherwise(kept)
    return rows.select(*[(changed if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
