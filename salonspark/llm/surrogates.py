"""Replacing personal data and secrets by keyed surrogates of the same type and format.

Everything is done in the row that holds the text, by Spark expressions: entities are found with one pattern,
each distinct one draws a surrogate from a keyed hash, and the text is put together again. The same key gives an
entity the same surrogate in every document, so references to it still agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salonspark.llm.words import let

#: Forms of address by gender ("x": either), in Latin and Cyrillic script; the name after them is replaced.
TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor", "господин", "г-н"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа", "г-жа"], "x": ["Dr", "Doctor", "Prof", "Professor", "доктор", "профессор"]}

#: Given names and parts of surnames for surrogates, by gender and script.
GIVEN = {
    "m": ["Adam", "Bruno", "Conrad", "David", "Emil", "Felix", "Gabriel", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Martin", "Noel", "Oscar", "Paul"],
    "f": ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Irene", "Julia", "Karen", "Laura", "Maria", "Nina", "Olga", "Paula"],
    "m_cyrillic": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Игорь", "Кирилл", "Леонид", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан"],
    "f_cyrillic": ["Алла", "Белла", "Вера", "Галина", "Дарья", "Ева", "Зоя", "Инна", "Кира", "Лариса", "Марина", "Нина", "Ольга", "Полина", "Раиса", "София"],
}
PARTS = ["bar", "den", "fal", "gor", "hel", "kam", "lin", "mor", "nal", "per", "ros", "sel", "tar", "ven", "wil", "zan"]
PARTS_CYRILLIC = ["бар", "ден", "фал", "гор", "хел", "кам", "лин", "мор", "нал", "пер", "рос", "сел", "тар", "вен", "вил", "зан"]

#: Beginnings of common kinds of access keys; they are kept, so that a surrogate still looks like its kind.
KEY_STARTS = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|sk-|xox[abprs]-)"

#: Patterns by type; the first that fits at a place decides. Lengths are limited, so long texts take linear time.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "secret": r"(?<![\p{L}\p{N}])(?=[0-9]{0,127}[a-fA-F])(?=[a-fA-F]{0,127}[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "key": rf"(?<![\p{{L}}\p{{N}}]){KEY_STARTS}[A-Za-z0-9_-]{{16,255}}+",
    "ip6": r"(?<![\p{L}\p{N}:])(?=[a-fA-F:]{0,39}[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5}::[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})(?![\p{L}\p{N}:])",
    "ip": r"(?<![\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "number": r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:0[0-9]{2,4}[ .-][0-9]{3,4}[ .-][0-9]{3,4}|8[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{2}[ .-][0-9]{2}|\([0-9]{2,4}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,2}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|(?<=\+[0-9]{1,3}[ .-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){2,3})(?![\p{L}\p{N}])",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? \p{{Lu}}\p{{Ll}}{{1,30}}(?: \p{{Lu}}\p{{Ll}}{{1,30}})?",
}
ANY = "|".join(PATTERNS.values())

#: Every entity holds one of these; most texts do not, and are searched no further.
HINT = rf"[0-9@]|(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? \p{{Lu}}"

#: Draws for an entity whose surrogate is already taken in its document, before it is told apart by a number.
DRAWS = 6


def kind(entity: Column) -> Column:
    """Type of a found entity."""
    tests = {"email": r"@", "secret": r"^[0-9a-fA-F]{32,}$", "key": f"^{KEY_STARTS}", "ip6": r"^[0-9a-fA-F]*:", "ip": r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$", "number": r"^[0-9+(]"}
    found = F.lit("name")
    for name, test in reversed(tests.items()):
        found = F.when(entity.rlike(test), name).otherwise(found)
    return found


def in_format(entity: Column, stream: Column, letters: str = "bdfghjklmnprstvz") -> Column:
    """Letters and digits of the entity replaced from a stream of hexadecimal digits; case and all else stays."""
    parts = F.struct(
        F.split(entity, r"[\p{L}\p{N}]", -1).alias("between"),
        F.regexp_replace(entity, r"[^\p{L}\p{N}]", "").alias("core"),
        F.translate(stream, "abcdef", "824615").alias("digits"),
        F.translate(stream, "0123456789abcdef", letters).alias("letters"),
    )

    def drawn(p: Column, at: Column) -> Column:
        place, old = F.pmod(at, F.lit(128)) + 1, F.substring(p["core"], at + 1, F.lit(1))
        letter = F.substring(p["letters"], place, F.lit(1))
        return F.when(old == "", "").when(old.rlike("[0-9]"), F.substring(p["digits"], place, F.lit(1))).when(old.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)

    return let(parts, lambda p: F.array_join(F.transform(p["between"], lambda gap, at: F.concat(gap, drawn(p, at))), ""))


def pick(values: list[str], stream: Column, at: int) -> Column:
    """One of the 16 values, by one digit of the stream."""
    return F.element_at(F.array(*map(F.lit, values)), F.conv(F.substring(stream, at, 1), 16, 10).cast("int") + 1)


def described(entity: Column) -> Column:
    """The entity with its `kind` and its `id`: what two spellings of it share, its letters in lower case and digits."""
    core = F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    return let(kind(entity), lambda k: F.struct(F.concat(k, F.lit(":"), core).alias("id"), k.alias("kind"), entity.alias("entity")))


def surrogate(found: Column, key: str, draw: Column) -> Column:
    """The surrogate of a described entity in a draw: same type, format, script and gender.

    From DRAWS on, names and e-mail addresses carry the number of the draw, so no two of them are equal.
    """
    entity, kind_ = found["entity"], found["kind"]

    def email(stream: Column) -> Column:
        number = F.when(draw >= DRAWS, F.concat(F.lit("+"), draw.cast("string"), F.lit("@"))).otherwise("@")
        return F.concat(F.replace(in_format(F.regexp_replace(entity, r"\.\p{L}+$", ""), stream), F.lit("@"), number), F.regexp_extract(entity, r"\.\p{L}+$", 0))

    def secret(stream: Column) -> Column:
        new = F.substring(stream, F.lit(1), F.length(entity))
        return F.when(entity == F.upper(entity), F.upper(new)).otherwise(new)

    def address(stream: Column) -> Column:
        return F.concat_ws(".", *((F.conv(F.substring(stream, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)))

    def number_or_key(stream: Column) -> Column:
        start = rf"^(?:\+[0-9]{{1,3}}|{KEY_STARTS})"
        return F.concat(F.regexp_extract(entity, start, 0), in_format(F.regexp_replace(entity, start, ""), stream))

    def name(stream: Column) -> Column:
        title = F.regexp_extract(entity, r"^\S+ ", 0)
        form, cyrillic = F.regexp_replace(title, r"[. ]", ""), entity.rlike(r"\p{IsCyrillic}")
        woman = form.isin(TITLES["f"]) | (form.isin(TITLES["x"]) & entity.rlike(r"^\S+ \S+[aая]( |$)"))
        given = F.when(woman & cyrillic, pick(GIVEN["f_cyrillic"], stream, 1)).when(cyrillic, pick(GIVEN["m_cyrillic"], stream, 1)).when(woman, pick(GIVEN["f"], stream, 1)).otherwise(pick(GIVEN["m"], stream, 1))
        parts = [F.when(cyrillic, pick(PARTS_CYRILLIC, stream, k)).otherwise(pick(PARTS, stream, k)) for k in (2, 3, 4)]
        number = F.when(draw >= DRAWS, F.concat(F.lit("-"), F.initcap(F.translate(draw.cast("string"), "0123456789", "abdeiklmno")))).otherwise("")
        ending = F.when(woman & cyrillic, "ова").when(cyrillic, "ов").otherwise("")
        return F.concat(title, F.when(entity.rlike(r"^\S+ \S+ \S"), F.concat(given, F.lit(" "))).otherwise(""), F.initcap(F.concat(*parts)), ending, number)

    def of_kind(stream: Column) -> Column:
        return F.when(kind_ == "email", email(stream)).when(kind_ == "secret", secret(stream)).when(kind_ == "ip", address(stream)).when(kind_ == "ip6", in_format(entity, stream, "abcdefabcdefabcd")).when(kind_.isin("number", "key"), number_or_key(stream)).otherwise(name(stream))

    return let(F.sha2(F.concat_ws("/", F.lit(key), found["id"], draw.cast("string")), 512), of_kind)


def draws(found: Column, key: str) -> Column:
    """A map from each distinct entity of a document to the draw it takes.

    An entity moves on to its next draw while its surrogate is that of an earlier entity or is itself an entity of
    the document, so different entities stay different and no surrogate points to a real one.
    """
    start = F.array().cast("array<struct<id:string,draw:int,new:string>>")

    def settled(forms: Column) -> Column:
        def option(form: Column, draw: Column) -> Column:
            return F.struct(form["id"].alias("id"), draw.alias("draw"), described(surrogate(form, key, draw))["id"].alias("new"))

        def settle(done: Column, form: Column) -> Column:
            options = F.transform(F.sequence(F.lit(0), F.lit(DRAWS)), lambda d: option(form, F.when(d < DRAWS, d).otherwise(DRAWS + F.size(done))))
            free = F.filter(options, lambda o: (o["draw"] >= DRAWS) | ~F.array_contains(forms["id"], o["new"]) & ~F.array_contains(done["new"], o["new"]))
            return F.concat(done, F.slice(free, 1, 1))

        return F.aggregate(forms, start, settle)

    # One spelling of each identity stands for all: sorting puts equal identities side by side.
    forms = let(F.array_sort(found), lambda f: F.filter(f, lambda one, at: (at == 0) | (one["id"] != F.get(f, at - 1)["id"])))
    return let(let(forms, settled), lambda done: F.map_from_arrays(done["id"], done["draw"]))


def with_surrogates(docs: DataFrame, key: str, text: str = "text", count: str = "n_entities") -> DataFrame:
    """The documents with every entity in `text` replaced, and the number of replaced entities in `count`.

    A null text stays null and has 0 entities. Repeated rows give repeated results. A column that is already
    named `count` is replaced; all others stay as they are.
    """
    whole = F.col(text)
    none = F.array().cast("array<string>")
    entities = F.when(whole.rlike(HINT), F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))).otherwise(none)

    def rebuilt(found: Column, drawn: Column) -> Column:
        new = F.transform(found, lambda e: surrogate(e, key, F.coalesce(F.element_at(drawn, e["id"]), F.lit(DRAWS))))
        return F.array_join(F.zip_with(F.split(whole, ANY, -1), new, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), "")

    changed = let(
        F.transform(entities, described),
        lambda found: F.struct(F.when(F.size(found) > 0, let(draws(found, key), lambda drawn: rebuilt(found, drawn))).otherwise(whole).alias("text"), F.size(found).alias("count")),
    )
    kept = [c for c in docs.columns if c.lower() not in (count.lower(), "_changed")]
    return docs.withColumn("_changed", changed).select(*(F.col("_changed.text").alias(c) if c == text else c for c in kept), F.col("_changed.count").alias(count))
