"""Replace personal data and secrets by keyed surrogates of the same kind.

Every detected entity is brought to a normal form, so that spellings of one
entity agree, and gets a surrogate that depends on a secret key only through a
digest. Surrogates keep the entity's form: letters stay letters of the same
case and script, digits stay digits, card numbers keep a valid check digit, and
people keep the gender their title tells. Two entities never share a surrogate,
and no surrogate is another entity of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.text import let
from shelfmark.session import reliable_checkpoint

# Titles that announce a person, by the gender they tell.
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
# What is looked for, in this order where several begin at one place.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?i:\b(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?)[\w+/.-]{8,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])[3-6]\d{3}(?:[ -]?\d){9,15}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{3}\)|\d{3}[.-](?=\d{3}[.-]))(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "person": rf"\b(?:{MALE}|{FEMALE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
# Every pattern above needs one of these; texts without them are passed over quickly.
NEEDED = rf"[@\d=:]|AKIA|ASIA|(?:{MALE}|{FEMALE})\.? \p{{Lu}}"
# The part of an entity that stays: labels, titles and prefixes that name its kind.
FIXED = {
    "secret": r"^(?i:password|passwd|token|secret|api_?key)\s*[=:]\s*[\"']?",
    "access_key": r"^AK?S?IA", "phone": r"^\+\d{1,3}(?=[ .(-])", "card": r"^\d", "iban": r"^[A-Z]{2}",
    "person": rf"^(?:{MALE}|{FEMALE})\.? ",
}
GIVEN_NAMES = {
    ("latin", "m"): "Adam Carl David Emil Felix Hugo Ivan Jonas Karl Leo Max Noah Oscar Paul Simon Victor",
    ("latin", "f"): "Ada Clara Diana Emma Flora Greta Helen Irene Julia Laura Maria Nina Olga Paula Sara Vera",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса Юлия",
}
SYLLABLES = {"latin": "ba do fe gi ka lu me no pa ri sa to ve wi za hel", "cyrillic": "ба до фе ги ка лу ме но па ри са то ве ви за хел"}


def kind_of(value: Column) -> Column:
    found = F.when(F.lit(False), F.lit(""))
    for kind, pattern in KINDS.items():
        found = found.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind))
    return found


def fixed_part(kind: Column, value: Column) -> Column:
    part = F.when(F.lit(False), F.lit(""))
    for k, pattern in FIXED.items():
        part = part.when(kind == k, F.regexp_extract(value, pattern, 0))
    return F.coalesce(part, F.lit(""))


def normal_form(kind: Column, rest: Column) -> Column:
    """What all spellings of an entity have in common."""
    plain = F.lower(F.regexp_replace(rest, r"[^\p{L}\p{N}]+", ""))
    return F.when(kind.isin("email", "ip", "person"), F.lower(rest)).when(kind.isin("secret", "access_key"), rest).otherwise(plain)


def draw(seed: Column, i: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")


def pick(words: str, seed: Column, i: Column) -> Column:
    options = words.split()
    return F.get(F.array(*map(F.lit, options)), draw(seed, i, len(options)))


def respell(normal: Column, seed: Column) -> Column:
    """Every letter and digit drawn anew; hexadecimal strings stay hexadecimal.
    Cyrillic and Latin letters keep their script, and other marks stay."""
    is_hex = normal.rlike(r"^(?=.*\d)[0-9a-f]{12,}$")

    def new(c: Column, i: Column) -> Column:
        letter = lambda first, n: F.char(F.lit(ord(first)) + draw(seed, i, n))
        return (
            F.when(c.rlike("[1-9]"), F.char(F.lit(49) + draw(seed, i, 9)))
            .when(c == "0", F.char(F.lit(48) + draw(seed, i, 10)))
            .when(is_hex, letter("a", 6))
            .when(c.rlike("[A-Z]"), letter("A", 26))
            .when(c.rlike(r"[\u0430-\u044f]"), F.substring(F.lit("".join(map(chr, range(0x430, 0x450)))), draw(seed, i, 32) + 1, F.lit(1)))
            .when(c.rlike(r"\p{L}"), letter("a", 26))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(normal, ""), new), "")


def with_check_digit(digits: Column) -> Column:
    """The last digit set so that the Luhn sum of a card number is right."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0), lambda a, x: a + x)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(key: str) -> Column:
    """The surrogate of (kind, fixed, normal) at an ``attempt``."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "normal", F.col("attempt").cast("string")), 256)
    normal, at = F.col("normal"), lambda i: F.lit(i)
    octets = F.array_join(F.transform(F.split(normal, r"\."), lambda _, i: (draw(seed, i, 254) + 1).cast("string")), ".")
    host = F.regexp_extract(normal, r"\.\p{L}+$", 0)
    mail = F.concat(respell(F.substring(normal, F.lit(1), F.length(normal) - F.length(host)), seed), host)

    def person(script: str) -> Column:
        gender = F.when(F.col("fixed").rlike(f"^(?:{FEMALE})\\.? $"), pick(GIVEN_NAMES[script, "f"], seed, at(0))).otherwise(
            pick(GIVEN_NAMES[script, "m"], seed, at(0)))
        family = F.initcap(F.concat(*(pick(SYLLABLES[script], seed, at(i)) for i in range(1, 5))))
        return F.when(normal.contains(" "), F.concat(gender, F.lit(" "), family)).otherwise(family)

    card = F.substring(with_check_digit(F.concat("fixed", respell(normal, seed))), F.lit(2), F.length(normal))
    return (
        F.when(F.col("kind") == "ip", octets).when(F.col("kind") == "email", mail).when(F.col("kind") == "card", card)
        .when(F.col("kind") == "person", F.when(normal.rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin")))
        .otherwise(respell(normal, seed))
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, fixed, normal, surrogate), with no surrogate given twice or equal
    to an entity. Entities that collide try again; the first in order stays."""
    same = ["kind", "fixed", "surrogate"]
    left = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.lower("normal").alias("low")).distinct()
    done = None
    while True:
        tried = left.withColumn("surrogate", surrogate(key))
        if done is not None:
            tried = tried.unionByName(done)
        clash = tried.withColumn("low", F.lower("surrogate")).join(real.withColumn("exists", F.lit(True)), ["kind", "low"], "left")
        first = tried.groupBy(*same).agg(F.min(F.struct("attempt", "normal")).alias("first"))
        judged = reliable_checkpoint(clash.join(first, same).withColumn(
            "again", F.col("exists").isNotNull() | (F.struct("attempt", "normal") != F.col("first"))).drop("low", "exists", "first"))
        done = judged.filter("not again").drop("again")
        left = judged.filter("again").select("kind", "fixed", "normal", (F.col("attempt") + 1).alias("attempt"))
        if left.isEmpty():
            return done.drop("attempt")


def in_form(value: Column, fixed: Column, new: Column, kind: Column) -> Column:
    """Write the surrogate the way the entity was written: same separators and case."""
    rest = F.substring(value, F.length(fixed) + 1, F.length(value))
    upto = lambda i: F.length(F.regexp_replace(F.substring(rest, F.lit(1), i), r"[^\p{L}\p{N}]+", ""))
    cased = lambda c, x: F.when(c.rlike(r"\p{Lu}"), F.upper(x)).otherwise(x)
    filled = F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(
        c.rlike(r"[\p{L}\p{N}]"), cased(c, F.substring(new, upto(i + 1), F.lit(1)))).otherwise(c)), "")
    whole = kind.isin("ip", "person", "secret", "access_key", "email")
    return F.concat(fixed, F.when(whole, new).otherwise(filled))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with surrogates in ``text`` and their number,
    ``n_replaced``.

    Texts without entities, null ones included, stay as they are. The same
    entity has the same surrogate in all documents under one ``key``. Repeated
    rows come back repeated.
    """
    value = F.col("value")
    found = docs.filter(F.col("text").rlike(NEEDED)).select(
        F.xxhash64("text").alias("of_text"), F.length("text").alias("of_length"),
        F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("i", "value"),
    ).distinct().withColumn("kind", kind_of(value)).withColumn("fixed", fixed_part(F.col("kind"), value)).withColumn(
        "normal", normal_form(F.col("kind"), F.substring(value, F.length("fixed") + 1, F.length(value))))
    # A label before a secret, or the country code of a phone, is no part of who it is.
    found = reliable_checkpoint(found.withColumn("label", F.col("fixed")).withColumn(
        "fixed", F.when(F.col("kind").isin("card", "person"), F.col("fixed")).otherwise("")))
    names = distinct_surrogates(found.filter("kind is not null").select("kind", "fixed", "normal").distinct(), key)
    written = F.coalesce(in_form(value, F.col("label"), F.col("surrogate"), F.col("kind")), value)
    new = found.join(names, ["kind", "fixed", "normal"], "left").groupBy("of_text", "of_length").agg(
        F.sort_array(F.collect_list(F.struct("i", written.alias("new")))).alias("new"))
    joined = docs.join(new, (F.xxhash64("text") == F.col("of_text")) & (F.length("text") == F.col("of_length")), "left")
    between = F.split("text", ANY)
    replaced = let(between, lambda parts: F.array_join(F.transform(
        parts, lambda part, i: F.concat(part, F.coalesce(F.get("new.new", i), F.lit("")))), ""))
    return joined.select(
        *(F.when(F.col("new").isNull(), F.col("text")).otherwise(replaced).alias("text") if c == "text" else docs[c] for c in docs.columns),
        F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).cast("long").alias("n_replaced"))


def run_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key="documents")
