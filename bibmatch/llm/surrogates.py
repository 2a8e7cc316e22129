"""Keyed surrogates for personal data in texts.

E-mail addresses, phone, card, bank account and social security numbers, IP
addresses, credentials and names
after a title are replaced by made-up values of the same kind: digits stay
digits, letters stay letters of their script and case, a man's name stays a
man's name.  A name found after a title is replaced wherever its parts stand in
the text.  The replacement is a keyed one-to-one mapping of each format, so an
entity has the same surrogate everywhere and no two entities share one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.sources.tables import read_table

MALE_TITLES = "Mr|Herr|Señor|Monsieur|Господин"
FEMALE_TITLES = "Mrs|Ms|Frau|Señora|Madame|Госпожа"
OTHER_TITLES = "Dr|Prof|Doctor|Professor|[Nn]ame is|[Nn]ame ist"  # of either gender
# Given names by gender and script; a listed name is replaced from its own list.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Paul", "Peter", "Martin"),
    ("Mary", "Anna", "Linda", "Susan", "Laura", "Julia", "Emma", "Sarah", "Maria", "Helen"),
    ("Иван", "Пётр", "Олег", "Борис", "Павел", "Антон"),
    ("Анна", "Ольга", "Мария", "Елена", "Ирина", "Вера"),
)
KEYWORD = r"(?i:token|password|passwd|secret|api_?key)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
VERSION = r"(?i:version|release|build|ver\.|\bv\.?)"
# Every repeat is bounded or gives nothing back, and none starts inside a longer
# run, so that the time grows with the length of a text.  The first character is
# tested before any look-behind, which costs far more.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,256}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){1,30}",
    "secret": rf"""\b{KEYWORD}\s?[=:]\s?["']?[^\s"']{{8,}}""",
    "ip": rf"(?=\d)(?<![\d.])(?<!{VERSION}[ :]{{0,2}}){OCTET}(?:\.{OCTET}){{3}}(?![\d.])",
    # Three, three and four digits, or any grouping after a country or trunk code.
    "phone": r"(?=[\d+(])(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}|\+[1-9](?:[ ./()-]{0,2}\d){7,14}|0\d{1,4}[ /-]\d{6,8})(?!\d)",
    "card": r"(?=\d)(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "social_security": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "bank_account": r"(?=[A-Z])\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
}
ANY = "(?U)" + "|".join(PATTERNS.values())
NAME_PART = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}{1,40}+){1,4}+"
TITLED = rf"(?U)\b({MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? ({NAME_PART}(?:[ -]{NAME_PART}){{0,2}})"
# What stays readable at the start of an entity: its keyword or country.
KEPT = rf"""^(?:{KEYWORD}\s?[=:]\s?["']?|\+\d{{1,3}}[ -]?)"""
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")
# First and last code points of other scripts: accented Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, the scripts of India, Thai, Georgian, more Latin and Greek, Japanese.
SCRIPTS = ((0xC0, 0x17F), (0x370, 0x3FF), (0x400, 0x52F), (0x531, 0x587), (0x5D0, 0x5EA), (0x620, 0x669),
           *((first, first + 0x7F) for first in range(0x900, 0xD80, 0x80)), (0xE01, 0xE59), (0x10D0, 0x10FA),
           (0x1E00, 0x1EFF), (0x1F00, 0x1FFF), (0x3041, 0x3096), (0x30A1, 0x30FA))
WIDE = ((0x4E00, 0x9FA5), (0xAC00, 0xD7A3))  # Chinese characters and Korean syllables, without gaps


def _other_alphabets() -> list[str]:
    """The small letters, capitals, letters without case and digits of each script."""
    kinds = (str.islower, str.isupper, lambda c: c.isalpha() and not c.islower() and not c.isupper(), str.isdecimal)
    known = set("".join(ALPHABETS))
    found = ("".join(c for c in map(chr, range(first, last + 1)) if kind(c) and c not in known) for first, last in SCRIPTS for kind in kinds)
    return [alphabet for alphabet in found if alphabet]


def _moved(value: Column, choices: Column, size: Column | int, shift: Column) -> Column:
    """``value`` moved by ``shift`` places in a circular list."""
    return F.element_at(choices, (F.pmod(F.array_position(choices, value) - 1 + shift, F.lit(size)) + 1).cast("int"))


def _letters(text: Column, key: str) -> Column:
    """Every digit and letter moved within its alphabet by an amount that
    depends on the key and on all that stands before it; one-to-one for texts
    of one format."""

    def one(letter: Column, at: Column) -> Column:
        shift = F.pmod(F.xxhash64(F.lit(key), F.length(text), F.substring(text, F.lit(1), at)), F.lit(1 << 20))

        def within(alphabets: list[str], other: Column) -> Column:
            alphabet = F.get(F.filter(F.lit(alphabets), lambda a: F.instr(a, letter) > 0), F.lit(0))
            return F.coalesce(F.substring(alphabet, (F.pmod(F.instr(alphabet, letter) - 1 + shift, F.length(alphabet)) + 1).cast("int"), F.lit(1)), other)

        code, other = F.ascii(letter), letter  # the code point, of any script
        for first, last in WIDE:
            moved = F.pmod(code - first + shift, F.lit(last - first + 1)) + first
            other = F.when(code.between(first, last), F.decode(F.unhex(F.hex(moved)), "UTF-16BE")).otherwise(other)
        return F.when(code < 128, within(list(ALPHABETS[:3]), letter)).otherwise(within([*_other_alphabets(), *ALPHABETS[3:]], other))

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _address(ip: Column, key: str) -> Column:
    parts = F.split(ip, r"\.")
    octet = lambda part, at: F.pmod(part.cast("int") + F.pmod(F.xxhash64(F.lit(key), F.slice(parts, F.lit(1), at)), F.lit(256)), F.lit(256)).cast("string")
    return F.array_join(F.transform(parts, octet), ".")


def _part(word: Column, key: str) -> Column:
    """The surrogate of one part of a name, from that part alone.  A listed given
    name moves within its list; any other part is moved on until it is none of
    the listed names, which keeps the mapping one-to-one."""
    listed = [name for names in GIVEN_NAMES for name in names]
    step = lambda other, _: F.when(other.isin(*listed), _letters(other, key)).otherwise(other)
    found = F.aggregate(F.sequence(F.lit(1), F.lit(len(listed))), _letters(word, key), step)
    for names in GIVEN_NAMES:
        shift = F.lit(1) + F.pmod(F.xxhash64(F.lit(key)), F.lit(len(names) - 1))
        found = F.when(word.isin(*names), _moved(word, F.array(*map(F.lit, names)), len(names), shift)).otherwise(found)
    return found


def _people(text: Column, key: str) -> Column:
    """Every part of the names after a title in ``text`` with its surrogate.  An
    unlisted given name gets a listed one of the title's gender in front of its
    own letters: there are more names than listed ones, and no two may meet."""
    listed = [name for names in GIVEN_NAMES for name in names]

    def parts(titled: Column) -> Column:
        words = F.split(F.regexp_extract(titled, TITLED, 2), "[ -]")
        title = F.regexp_extract(titled, TITLED, 1)
        either = ~title.isin(*MALE_TITLES.split("|"), *FEMALE_TITLES.split("|"))
        male = title.isin(*MALE_TITLES.split("|")) | (either & (F.xxhash64(F.lit(key), words) % 2 == 0))

        def one(word: Column, at: Column) -> Column:
            given = (at == 0) & (F.size(words) > 1) & ~word.isin(*listed)
            pick = lambda names: F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(F.lit(key), word), F.lit(len(names))) + 1).cast("int"))
            latin, russian = (F.when(male, pick(GIVEN_NAMES[i])).otherwise(pick(GIVEN_NAMES[i + 1])) for i in (0, 2))
            front = F.when(word.rlike("^[А-Яа-яЁё]"), russian).otherwise(latin)
            new = F.when(given, F.concat(front, F.lit("-"), _letters(word, f"{key} given"))).otherwise(_part(word, key))
            return F.struct(word.alias("word"), given.alias("given"), new.alias("new"))

        return F.transform(words, one)

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), parts))


def _check_sum(number: Column) -> Column:
    """The sum whose last digit is 0 for valid card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[ -]", ""), ""))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _card(number: Column, key: str) -> Column:
    """A valid card number for a valid one; any other number is no card."""
    moved = F.concat(_letters(F.substring(number, F.lit(1), F.length(number) - 1), key), F.lit("0"))
    # A nested transform computes the moved digits once.
    new = F.transform(F.array(moved), lambda m: F.concat(F.substring(m, F.lit(1), F.length(m) - 1), ((10 - _check_sum(m) % 10) % 10).cast("string")))[0]
    return F.when(_check_sum(number) % 10 == 0, new).otherwise(number)


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one detected entity other than a name."""
    kept = F.regexp_extract(entity, KEPT, 0)
    value = F.substring(entity, F.length(kept) + 1, F.length(entity))
    domain = F.regexp_extract(entity, r"(\.[A-Za-z]+)$", 1)  # an address keeps its top-level domain
    return (
        F.when(kept.rlike(f"^{KEYWORD}"), F.concat(kept, _letters(value, key)))
        .when(entity.contains("@"), F.concat(_letters(F.substring(entity, F.lit(1), F.length(entity) - F.length(domain)), key), domain))
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), _address(entity, key))
        .when(entity.rlike(r"^\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}$"), _card(entity, key))
        .otherwise(F.concat(kept, _letters(value, key)))
    )


def _replaced(text: Column, people: Column, key: str) -> Column:
    """``text`` with surrogates for its entities and for all parts of ``people``."""
    # Longer parts come before their own beginnings.
    words = F.array_join(F.sort_array(F.array_distinct(people["word"]), asc=False), "|")
    pattern = F.when(F.size(people) > 0, F.concat(F.lit(ANY + r"|\b(?:"), words, F.lit(r")\b"))).otherwise(F.lit(ANY))

    def new(entity: Column) -> Column:
        part = F.array_max(F.filter(people, lambda p: p["word"] == entity))  # a given name first
        return F.coalesce(part["new"], surrogate(entity, key))

    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new)
    # The text between entities, each followed by the next surrogate.
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    return F.array_join(parts, "")


def replace_private(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced.  Texts
    without any, null and empty ones stay as they are.  Keep ``key`` secret and
    the same wherever documents have to match."""
    text = F.col(f"`{text_col}`")
    # Nested transforms find the people of a text once.
    replaced = F.transform(F.array(_people(text, key)), lambda people: _replaced(text, people, key))[0]
    replaced = F.when(text.rlike(f"{ANY}|{TITLED}"), replaced).otherwise(text)
    return docs.select(*[replaced.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Every distinct entity, names with their title, and its surrogate."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"{ANY}|{TITLED}"), F.lit(0))
    found = docs.select(F.explode(found).alias("entity")).distinct()
    return replace_private(found.withColumn("surrogate", F.col("entity")), key, "surrogate")


def collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity, to check a key before
    use; each format and each part of a name is mapped one-to-one."""
    return entities(docs, key, text_col).groupBy("surrogate").agg(F.count(F.lit(1)).alias("entities")).filter("entities > 1")


def private_data_replaced(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_private(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
