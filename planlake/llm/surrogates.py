"""Replace personal data in texts by surrogates of the same kind and format.

E-mail addresses, phone numbers, IP addresses, long numbers such as those of
cards, hexadecimal secrets and names after a title are found by one pattern.
Each distinct entity gets a surrogate from a keyed hash: the same one wherever
it occurs, another one for every other entity, and none that is itself an entity
of the corpus.  Where two would get the same, all but one are hashed again, and
family names become a syllable longer, so that there are enough for all.
A name found after a title is followed through its text: its parts, alone or
after another title, become the same parts of its surrogate.
Everything runs as Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlake.llm.words import free_name

_MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr|Prof)\b\.? "

_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
    r"\+\d(?:[ ().-]{0,2}\d){7,14}\b",
    r"\b0\d(?:[ .-]\d{2}){4}\b(?![ -]?\d)",
    r"\b0\d{2,4}[ /-](?:\d{3,4}[ -]\d{4}|\d{6,8})\b(?![ -]?\d)",
]

#: Kind -> pattern, in order of precedence where two start at the same place.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": "|".join(_PHONES),
    "ip": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "number": r"\b\d(?:[ -]?\d){12,18}\b",
    "secret": r"\b(?=[A-Fa-f]*+\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})\b",
    "name": rf"\b{_TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
PATTERN = "|".join(KINDS.values())
_CAPITALISED = r"(?<!\p{L})\p{Lu}\p{L}+"

#: Given names by script and gender, and the syllables of family names.
_GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Erik Felix Hugo Ivan Jonas Leon Martin Oscar Paul Simon Tomas Victor",
    ("latin", "f"): "Alice Bella Clara Diana Elena Flora Helen Irene Julia Laura Maria Nora Paula Sofia Teresa Vera",
    ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Тимур Юрий",
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Софья",
}
_SYLLABLES = {
    "latin": "bal den for gan hol kar lin mor nes pel ros san tor ul ver wen",
    "cyrillic": "бал ден фор ган хол кар лин мор нес пел рос сан тор ул вер зен",
}


def _entity(mention: Column) -> Column:
    """kind, canon (equal for mentions of the same entity), gender and script of a mention."""
    kind = F.lit("name")
    for name, pattern in reversed(list(KINDS.items())[:-1]):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    canon = F.when(kind == "email", F.lower(mention)).when(kind == "name", F.regexp_replace(mention, f"^{_TITLE}", ""))
    canon = canon.when(kind.isin("secret", "ip"), mention).otherwise(F.regexp_replace(mention, "[^0-9]", ""))
    gender = F.when(kind != "name", None).when(mention.rlike(rf"^(?:{_FEMALE})\b"), "f").when(mention.rlike(rf"^(?:{_MALE})\b"), "m")
    return F.struct(kind.alias("kind"), canon.alias("canon"), gender.alias("gender"))


def _byte(digest: Column, i: Column | int) -> Column:
    """The i-th byte of a hexadecimal digest, starting over at its end."""
    at = F.lit(i) if isinstance(i, int) else i
    return F.conv(F.substring(digest, (at % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _picked(words: str, byte: Column) -> Column:
    choices = words.split()
    return F.get(F.array(*map(F.lit, choices)), byte % len(choices))


def _surrogate(key: str, attempt: int) -> Column:
    """A stand-in for the canonical form of columns kind, canon and gender."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "canon"), 256)
    longer = F.concat(digest, F.sha2(digest, 256))

    def redrawn(text: Column) -> Column:
        def sign(c: Column, i: Column) -> Column:
            drawn = _byte(digest, i)
            letter = F.char(97 + drawn % 26)
            return F.when(c.rlike("[0-9]"), (drawn % 10).cast("string")).when(c.rlike("[A-Za-z]"), letter).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), sign), "")

    email = F.concat(redrawn(F.substring_index("canon", "@", 1)), F.lit("@"), F.substring(digest, 57, 8), F.lit(".example.org"))
    ip = F.concat_ws(".", *[(_byte(digest, i) % (223 if i == 0 else 256) + int(i == 0)).cast("string") for i in range(4)])
    secret = F.substring(longer, F.lit(1), F.length("canon"))
    secret = F.when(F.col("canon").rlike("[A-F]"), F.upper(secret)).otherwise(secret)

    def person(script: str) -> Column:
        family = F.initcap(F.concat(*[_picked(_SYLLABLES[script], _byte(digest, i)) for i in range(1, 6 + attempt)]))
        woman = F.coalesce(F.col("gender") == "f", _byte(digest, 9) % 2 == 0)
        given = F.when(woman, _picked(_GIVEN[script, "f"], _byte(digest, 0))).otherwise(_picked(_GIVEN[script, "m"], _byte(digest, 0)))
        return F.when(F.contains("canon", F.lit(" ")), F.concat_ws(" ", given, family)).otherwise(family)

    name = F.when(F.col("canon").rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin"))
    kind = F.col("kind")
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "secret", secret).when(
        kind == "name", name
    ).otherwise(redrawn(F.col("canon")))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canon, surrogate) for distinct entities (kind, canon, gender); no surrogate twice, none an entity."""
    known = entities.checkpoint()
    waiting, done, attempt = known, known.select("kind", "canon", F.lit("").alias("surrogate")).limit(0), 0
    while not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("canon").alias("canon"))
        free = first.join(known.select("kind", F.col("canon").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        done = done.union(free.select("kind", "canon", "surrogate")).checkpoint()
        waiting = known.join(done.select("kind", "canon"), ["kind", "canon"], "left_anti")
        attempt += 1
    return done


def _formatted(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate as written in a mention: with its title, country code, spaces and brackets."""
    title = F.regexp_extract(mention, f"^{_TITLE}", 0)
    code = F.regexp_extract(mention, r"^\+\d{1,3}", 0)
    skipped = F.length(F.regexp_replace(code, "[^0-9]", ""))
    places = F.split(F.substring(mention, F.length(code) + 1, F.length(mention)), "")

    def sign(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.array_join(F.slice(places, 1, i + 1), ""), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(surrogate, skipped + before, F.lit(1))).otherwise(c)

    digits = F.concat(code, F.array_join(F.transform(places, sign), ""))
    return F.when(kind == "name", F.concat(title, surrogate)).when(kind.isin("phone", "number"), digits).otherwise(surrogate)


def _name_parts(each: DataFrame) -> DataFrame:
    """(k1, k2, part, owner, place): whose name each part of a text's names is, and which word of it.

    A full name goes before a single one, and a family name before a given one.
    """
    words = F.split("canon", " ")
    parts = each.filter("kind = 'name'").select("k1", "k2", "canon", F.size(words).alias("n"), F.posexplode(words).alias("place", "part"))
    first = F.min(F.struct(-F.col("n"), -F.col("place"), "canon", "place"))
    return parts.groupBy("k1", "k2", "part").agg(first.alias("of")).select(
        "k1", "k2", "part", F.col("of.canon").alias("owner"), F.col("of.place").alias("place")
    )


def _followed(piece: Column, names: Column) -> Column:
    """piece with the words that names has replaced."""
    pairs = F.zip_with(
        F.split(piece, _CAPITALISED),
        F.regexp_extract_all(piece, F.lit(_CAPITALISED), 0),
        lambda before, word: F.concat(before, F.coalesce(F.element_at(names, word), word, F.lit(""))),
    )
    return F.when(F.size(names) > 0, F.array_join(pairs, "")).otherwise(piece)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", result: str = "n_replaced") -> DataFrame:
    """docs with personal data in text replaced, and the number of replacements in a column named result.

    docs needs text; other columns pass through, except one named as result,
    which is replaced.  key is the secret that makes surrogates repeatable and
    hard to trace back.  A part of a name that its text also has as a word in
    lower case, such as Will, is replaced only after a title.  A null text stays
    null, with 0 replacements.  Repeated rows get equal texts.
    """
    own = ("text_key_1", "text_key_2", "mentions", "replacements", "name_parts")
    k1, k2, found, new, names = (free_name(docs, name) for name in own)
    mentions = F.coalesce(F.regexp_extract_all(text, F.lit(PATTERN), 0), F.array().cast("array<string>"))
    marked = docs.withColumn(found, mentions)
    clean = marked.filter(F.size(found) == 0).withColumn(result, F.lit(0)).drop(found)

    hit = marked.filter(F.size(found) > 0).withColumns({k1: F.xxhash64(text), k2: F.xxhash64(F.lit(1), F.col(text))})
    each = hit.select(F.col(k1).alias("k1"), F.col(k2).alias("k2"), F.explode(found).alias("mention")).distinct()
    each = each.withColumn("entity", _entity(F.col("mention"))).select("k1", "k2", "mention", "entity.*").checkpoint()
    parts = _name_parts(each).checkpoint()
    single = parts.select("k1", "k2", F.lit("name").alias("kind"), F.col("part").alias("canon"), "owner", "place")
    each = each.join(single, ["k1", "k2", "kind", "canon"], "left")
    each = each.withColumn("gender", F.when(F.coalesce(F.col("owner") == F.col("canon"), F.lit(True)), F.col("gender")))
    each = each.withColumn("canon", F.coalesce("owner", "canon"))
    known = assign_surrogates(each.groupBy("kind", "canon").agg(F.max("gender").alias("gender")), key)
    part = F.get(F.split("surrogate", " "), F.col("place"))
    stand_in = F.when(F.col("place").isNotNull(), part).otherwise(F.col("surrogate"))
    written = each.join(known, ["kind", "canon"]).withColumn("new", _formatted(F.col("mention"), F.col("kind"), stand_in))
    written = written.groupBy("k1", "k2").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias(new))
    people = known.filter("kind = 'name'").select(F.col("canon").alias("owner"), "surrogate")
    people = parts.join(people, "owner").groupBy("k1", "k2").agg(F.map_from_entries(F.collect_list(F.struct("part", part))).alias(names))
    written = written.join(people, ["k1", "k2"], "left").withColumnsRenamed({"k1": k1, "k2": k2})

    ordinary = F.split(text, r"[,.;:!?]*\s+")
    uncommon = F.map_filter(names, lambda word, _: ~F.array_contains(ordinary, F.lower(word)))
    replaced = hit.join(written, [k1, k2]).withColumn(names, uncommon)
    between = F.split(text, PATTERN)
    pieces = F.zip_with(
        between,
        F.col(found),
        lambda a, m: F.concat(_followed(a, F.col(names)), F.coalesce(F.element_at(F.col(new), m), F.lit(""))),
    )
    words = F.flatten(F.transform(between, lambda a: F.regexp_extract_all(a, F.lit(_CAPITALISED), 0)))
    more = F.size(F.filter(words, lambda word: F.map_contains_key(F.col(names), word)))
    count = F.size(found) + F.when(F.size(names) > 0, more).otherwise(0)
    replaced = replaced.withColumns({result: count, text: F.array_join(pieces, "")})
    return clean.unionByName(replaced.drop(k1, k2, found, new, names))
