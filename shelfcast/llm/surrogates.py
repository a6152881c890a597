"""Replace personal data and secrets by consistent surrogates of the same kind.

Detected are e-mail addresses, phone numbers, IPv4 addresses, payment cards,
social security numbers, IBANs, access tokens, and names after a title, with
initials, particles, hyphens and all further capitalised words. Each
is replaced by a keyed surrogate that looks alike: digits stay digits and
letters letters, separators stay, a valid card number stays valid, and a name
keeps its title, gender and script. Surrogate domains lie in example.com, .org
or .net, which nobody owns.

One entity has the same surrogate in all documents, however it is written. To
keep different entities apart, all surrogates are checked against each other
and against all entities: those that collide get another one, until none do.
Only such exceptions have to be joined to the documents; all other surrogates
are computed in place from the entity and the key.

Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
    "neutral": ["Dr", "Prof"],
}
GIVEN_NAMES = {
    ("female", "latin"): ["Anna", "Clara", "Elena", "Emma", "Ines", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("male", "latin"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Leon", "Lucas", "Martin", "Oscar", "Paul"],
    ("neutral", "latin"): ["Alex", "Andrea", "Charlie", "Dominique", "Kim", "Luca", "Noa", "Robin", "Sam", "Sascha"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Максим", "Олег", "Павел", "Юрий"],
    ("neutral", "cyrillic"): ["Валя", "Женя", "Саша", "Слава", "Шура"],
}
SYLLABLES = {
    "latin": ["bar", "cor", "dal", "fen", "gar", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sten", "tor", "ver", "wal"],
    "cyrillic": ["бар", "вол", "гор", "дан", "зим", "кор", "лес", "мар", "нов", "пол", "рос", "сер", "тар", "фед", "чер", "шев"],
}
_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?"

# Lengths of account numbers by country. Others are read as far as their groups go.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in IBAN_LENGTHS.items()
)

# Each kind begins only where no part of it came before, so even a long run of letters is read once.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d{{2}})(?:(?:{_IBAN})(?![A-Za-z0-9])|[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))",
    "token": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,48})(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Card numbers of 13 and 14 digits begin with 4 and 3; others as long are mostly times.
    "card": r"(?<!\d)(?:4\d{12}|3\d{13}|\d{15,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
_LOCAL_PHONE = r"(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# A phone number ends where something else begins, if it can be complete by then: with seven digits,
# or with twelve where four more digits could belong to either. Numbers after +1 have a fixed length.
_AFTER_7, _AFTER_12 = ("(?<=" + n * r"\d[ .()-]{0,3}" + ")" for n in (7, 12))
_OTHERS = "|".join([*(PATTERNS[k] for k in ("email", "token", "ip", "ssn")), _LOCAL_PHONE, rf"(?!\d{{4}}(?:[ -]\d{{4}}){{4}}(?!\d))(?:{PATTERNS['card']})"])
_NEXT = rf"{_AFTER_7}(?:{_OTHERS})|{_AFTER_12}(?:{PATTERNS['card']})"
PATTERNS["phone"] = (
    r"(?<![\d+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    rf"|\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?(?!{_NEXT})\d{{2,4}}){{2,4}}(?!\d))|{_LOCAL_PHONE}"
)

# A name is made of words and initials, at least one word among them, up to where something else begins.
_PARTICLE = r"(?:(?:[Vv]on|[Vv]an|[Dd]e|[Dd]el|[Dd]ella|[Dd]i|[Dd]a|[Dd]os|[Dd]u)(?: (?:der|den|dem|la|las|los|le))? |d['’])"
_TITLES = rf"{_TITLE}(?: {_TITLE}(?= {_PARTICLE}?\p{{Lu}}))*+"
_OTHER = rf"(?!{_TITLE} {_PARTICLE}?\p{{Lu}}|{PATTERNS['email']}|{PATTERNS['iban']}|{PATTERNS['token']})"
_JOINED = r"(?:['’](?!(?:s|d|m|t|ll|re|ve)(?!\p{L}))|-(?:\p{Ll}{1,3}-)?(?=\p{Lu}))\p{L}[\p{L}\p{M}]*+"
_WORD = rf"{_PARTICLE}?\p{{Lu}}(?:[\p{{L}}\p{{M}}]++(?:{_JOINED})*+|(?:{_JOINED})++)"
_INITIAL = r"(?:\p{Lu}\.-?|\p{Lu}(?= \p{Lu}))"
PATTERNS["name"] = rf"(?<!\p{{L}}){_TITLES} (?:{_INITIAL} ?)*+{_OTHER}{_WORD}(?: ?(?<=[ .]){_OTHER}(?:{_WORD}|{_INITIAL}))*+"
# No kind begins between two letters a-z, nor with another character than these: most positions need no further look.
_FIRST = "A-Za-z0-9._%+(" + "".join(sorted({t[0] for titles in TITLES.values() for t in titles if not t[0].isascii()})) + "-"
PATTERN = rf"(?=[{_FIRST}])(?<![A-Za-z](?=[A-Za-z]))(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"


def _kind(entity: Column) -> Column:
    kind = F.when(entity.startswith("+"), "phone").otherwise("name")  # what follows can decide where a phone number ends
    for name in reversed([n for n in PATTERNS if n != "name"]):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _canonical(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity share."""
    compact = F.regexp_replace(entity, "[^0-9A-Za-z]", "")
    plus = F.when(entity.startswith("+"), F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)).otherwise("")
    return (
        F.when(kind == "email", F.lower(entity))
        .when(kind == "phone", F.concat(plus, F.lit(" "), F.substring(compact, F.greatest(F.length(plus), F.lit(1)), F.length(compact))))
        .when(kind == "ip", entity)
        .when(kind == "name", F.translate(entity, "’", "'"))
        .otherwise(compact)
    )


def _pick(choices: Column | list[str], digest: Column, at: Column | int) -> Column:
    """One of the choices (an array), by two hexadecimal digits of a digest."""
    options = F.array(*map(F.lit, choices)) if isinstance(choices, list) else choices
    number = F.conv(F.substring(digest, F.lit(at) * 2 % 126 + 1, F.lit(2)), 16, 10).cast("int")
    return F.element_at(options, number % F.size(options) + 1)


def _alike(text: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz", kept: Column | int = 0) -> Column:
    """Digits for digits and letters for letters of the same case; the first ``kept`` characters stay."""
    replaced = lambda char, i: (
        F.when(i < kept, char)
        .when(char.rlike("[0-9]"), _pick(list("0123456789"), digest, i))
        .when(char.rlike("[a-z]"), _pick(list(letters), digest, i))
        .when(char.rlike("[A-Z]"), _pick(list(letters.upper()), digest, i))
        .otherwise(char)
    )
    return F.array_join(F.transform(F.split(text, ""), replaced), "")


def _surrogate(canonical: Column, kind: Column, turn: Column, key: str) -> Column:
    """The surrogate of a canonical entity; ``turn`` counts those that collided before."""
    digest = lambda *of: F.sha2(F.concat_ws("|", F.lit(key), kind, turn, *of), 512)
    own = digest(canonical)
    more = F.when(turn > 0, turn.cast("string")).otherwise("")

    domain = F.sha2(F.concat_ws("|", F.lit(key), F.substring_index(canonical, "@", -1)), 512)
    label = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: _pick(list("abcdefghijklmnopqrstuvwxyz"), domain, i)), "")
    email = F.concat(_alike(F.substring_index(canonical, "@", 1), own), more, F.lit("@"), label, F.lit(".example."), _pick(["com", "org", "net"], domain, 9))

    octet = lambda i: F.conv(F.substring(own, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1
    luhn = lambda number: F.call_function("luhn_check", number)
    card = _alike(canonical, own, kept=1)
    stem = F.substring(card, F.lit(1), F.length(card) - 1)
    check = F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: luhn(F.concat(stem, d)))
    card = F.when(luhn(canonical), F.concat(stem, F.element_at(check, 1))).otherwise(card)

    title = F.regexp_extract(canonical, f"^{_TITLES}", 0)
    names = F.regexp_replace(F.substring(canonical, F.length(title) + 2, F.length(canonical)), rf"(?<!\p{{L}}){_PARTICLE}(?=\p{{Lu}})", "")
    words = F.split(names, r" |(?<=\.)-?(?=\p{L})")
    script = F.when(canonical.rlike(r" \p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.lit("neutral")
    for name in ("female", "male"):
        gender = F.when(canonical.rlike(f"^(?:{'|'.join(TITLES[name])})\\b"), name).otherwise(gender)
    given = F.lit(None).cast("array<string>")
    for (sex, letters), names in GIVEN_NAMES.items():
        given = F.when((gender == sex) & (script == letters), F.array(*map(F.lit, names))).otherwise(given)
    syllables = F.when(script == "latin", F.array(*map(F.lit, SYLLABLES["latin"]))).otherwise(F.array(*map(F.lit, SYLLABLES["cyrillic"])))
    family = digest(F.element_at(words, -1))  # so that a family keeps one name
    surname = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), turn + 2), lambda i: _pick(syllables, family, i)), ""))
    first = F.when(F.size(words) > 1, F.concat(_pick(given, digest(F.element_at(words, 1)), 0), F.lit(" "))).otherwise("")

    return (
        F.when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", *(octet(i) for i in range(4))))
        .when(kind == "card", card)
        .when(kind == "phone", _alike(canonical, own, kept=F.instr(canonical, " ")))
        .when(kind == "iban", _alike(canonical, own, kept=2))
        .when(kind == "token", F.when(canonical.rlike("^[0-9a-fA-F]+$"), _alike(canonical, own, "abcdef")).otherwise(_alike(canonical, own, kept=4)))
        .when(kind == "name", F.concat(title, F.lit(" "), first, surname))
        .otherwise(_alike(canonical, own))
    )


def _in_format_of(entity: Column, surrogate: Column, kind: Column) -> Column:
    """Write a surrogate with the separators and capitals of the entity."""
    compact = F.regexp_replace(surrogate, "[^0-9A-Za-z]", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))
    laid_out = F.transform(
        F.split(entity, ""), lambda char, i: F.when(char.rlike("[0-9A-Za-z]"), F.substring(compact, before(i), F.lit(1))).otherwise(char)
    )
    capitals = (entity == F.upper(entity)) & (entity != F.lower(entity))
    return (
        F.when(kind == "email", F.when(capitals, F.upper(surrogate)).otherwise(surrogate))
        .when(kind.isin("ip", "name"), surrogate)
        .otherwise(F.array_join(laid_out, ""))
    )


def _identified(entities: Column) -> Column:
    """An array of (entity, kind, canonical) from an array of entities."""
    kinds = F.transform(entities, lambda e: F.struct(e.alias("entity"), _kind(e).alias("kind")))
    return F.transform(
        kinds, lambda e: F.struct(e["entity"].alias("entity"), e["kind"].alias("kind"), _canonical(e["entity"], e["kind"]).alias("canonical"))
    )


def collisions(entities: DataFrame, key: str) -> DataFrame:
    """The turn of every entity (kind, canonical) whose first surrogate is not its own alone.

    Of entities with the same surrogate, the first in order keeps it. None
    keeps a surrogate that is itself an entity of the table.
    """
    taken = staged(entities.select("kind", "canonical", F.lit(0).alias("turn")).distinct())
    originals = taken.select("kind", F.col("canonical").alias("surrogate"), F.lit(-1).alias("turn"), F.lit("").alias("canonical"))
    while True:
        given = taken.withColumn("surrogate", _surrogate(F.col("canonical"), F.col("kind"), F.col("turn"), key))
        order = Window.partitionBy("kind", "surrogate").orderBy(F.when(F.col("turn") < 0, 0).otherwise(1), "canonical")
        ranked = given.unionByName(originals).withColumn("place", F.row_number().over(order)).where("turn >= 0")
        moved = staged(ranked.select("kind", "canonical", (F.col("turn") + (F.col("place") > 1).cast("int")).alias("turn"), "place"))
        taken = moved.drop("place")
        if moved.where("place > 1").isEmpty():
            return taken.where("turn > 0")


def with_surrogates(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with all detected entities in ``text`` replaced; ``count`` names a column for their number.

    ``key`` is the secret that decides the surrogates; with the same key and
    documents they are the same. NULL and empty texts, and texts without an
    entity, stay as they are, as do all other columns.
    """
    found = lambda: F.regexp_extract_all(text, F.lit(PATTERN), 0)
    entities = docs.select(F.explode(found()).alias("entity")).distinct()
    known = entities.select(F.inline(_identified(F.array("entity")))).select("kind", "canonical")
    turns = staged(collisions(known, key))
    marked = docs.withColumn("__found", F.coalesce(found(), F.array().cast("array<string>")))
    if turns.isEmpty():
        marked = marked.withColumn("__turns", F.lit(None).cast("map<string,int>"))
    else:
        # Keyed by text, so that copies share the work and rows need no id.
        of_text = F.sha2(text, 256)
        concerned = docs.select(of_text.alias("__text"), F.inline(_identified(found()))).join(turns, ["kind", "canonical"])
        entry = F.struct(F.concat_ws(":", "kind", "canonical"), "turn")
        maps = staged(concerned.groupBy("__text").agg(F.map_from_entries(F.collect_set(entry)).alias("__turns")))
        marked = marked.withColumn("__text", of_text).join(maps, "__text", "left").drop("__text")

    turn = lambda e: F.coalesce(F.element_at("__turns", F.concat_ws(":", e["kind"], e["canonical"])), F.lit(0))
    new = F.transform(
        _identified(F.col("__found")),
        lambda e: _in_format_of(e["entity"], _surrogate(e["canonical"], e["kind"], turn(e), key), e["kind"]),
    )
    between = F.split(text, PATTERN, -1)
    rebuilt = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    result = marked.withColumn(text, F.when(F.size("__found") > 0, rebuilt).otherwise(F.col(text)))
    if count:
        result = result.withColumn(count, F.size("__found"))
    return result.drop("__found", "__turns")
