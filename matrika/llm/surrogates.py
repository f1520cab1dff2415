"""Personal data and secrets replaced by keyed surrogates of the same type and format.

Every distinct entity of the corpus gets one surrogate, derived from a secret
key and the entity alone, so mentions of one person or number still agree
after the replacement, in any document. Surrogates are checked against each
other and against the entities of the corpus; those that collide are derived
anew, so different entities stay different. Phone and account numbers keep
their punctuation and length, cards and bank accounts valid check digits,
e-mail addresses and keys their letter case, and names their gender and script.

Names are found after a form of address; the same full names and surnames are
then replaced in the rest of their text, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.storage import free_name, read_table, stored

# Forms of address before a name, by gender; names without one are not looked for.
_FEMALE = "Mrs|MRS|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа|г-жа"
_MALE = "Mr|MR|Herr|Señor|Monsieur|Господин|г-н"
_EITHER = "Dr|Prof"

# Surrogate given names by gender and script, and the halves of surrogate surnames by script.
_GIVEN = {
    ("f", "latin"): ("Alma", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Marta", "Nora", "Paula"),
    ("m", "latin"): ("Anton", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Simon"),
    ("f", "cyrillic"): ("Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Лидия", "Нина", "Ольга", "Раиса"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Олег", "Павел", "Роман"),
}
# Endings of further given names, which start like surnames.
_GIVEN_END = {
    ("f", "latin"): ("na", "la", "ra", "lia", "nia", "ria", "tta", "sa"),
    ("m", "latin"): ("n", "s", "r", "no", "lio", "nus", "ro", "rd"),
    ("f", "cyrillic"): ("на", "ла", "ра", "лия", "ния", "рия", "та", "са"),
    ("m", "cyrillic"): ("н", "с", "р", "слав", "мир", "л", "т", "к"),
}
_SURNAME = {
    "latin": (
        ("Al", "Bar", "Cor", "Dal", "Er", "Fal", "Gar", "Hol", "Is", "Jan", "Kel", "Lor", "Mar", "Nor", "Or", "Pel"),
        ("ba", "ca", "da", "fe", "ga", "li", "ma", "na", "pe", "ra", "re", "sa", "ta", "ti", "va", "vi"),
        ("beck", "den", "dorf", "feld", "ford", "gren", "hall", "lund", "man", "mont", "ner", "rick", "son", "ton", "well", "wick"),
    ),
    "cyrillic": (
        ("Ал", "Бар", "Вел", "Гор", "Дар", "Ер", "Зар", "Кал", "Лар", "Мар", "Нов", "Ор", "Пол", "Род", "Сам", "Тар"),
        ("ба", "ва", "га", "да", "ди", "ка", "ла", "ли", "ма", "ми", "на", "ни", "ра", "ри", "са", "та"),
        ("бенко", "венко", "денко", "ленко", "менко", "ненко", "ренко", "тенко", "бич", "вич", "дич", "лич", "мич", "нич", "рич", "тич"),
    ),
}

_NAME = r"\p{Lu}[\p{L}'’-]{1,40}"
#: What counts as an entity; no alternative can start inside another one or a longer word.
ENTITY = "|".join(
    (
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
        rf"(?<![\p{{L}}\p{{N}}-])(?:{_FEMALE}|{_MALE}|{_EITHER})\.? (?:(?:{_NAME}|\p{{Lu}}\.) ){{0,3}}{_NAME}",
        # Keys and tokens that start with what they are for, such as sk_live_, and cloud access keys.
        r"(?<![\p{L}\p{N}_-])(?:[A-Za-z]{2,10}[_-]){1,3}(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,128}(?![\p{L}\p{N}_-])",
        r"(?<![\p{L}\p{N}_-])AKIA[0-9A-Z]{16}(?![\p{L}\p{N}_-])",
        # IPv4 addresses.
        r"(?<![\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
        # Phone numbers with a country code, an area code in brackets or both, then other groupings.
        r"(?<![\p{L}\p{N}])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
        r"(?<![\p{L}\p{N}+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])(?! [0-9])",
        # Social security numbers.
        r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        # Bank accounts with country and check digits.
        r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![\p{L}\p{N}])",
        # Payment cards and other long account numbers.
        r"(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
        # Keys and tokens in hexadecimal.
        r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    )
)


def has_entity(text: Column) -> Column:
    """Whether a text has an entity; false for null.

    Each has an @, a digit or a form of address, so most texts need no closer look.
    """
    hint = text.rlike("[@0-9]")
    for title in f"{_FEMALE}|{_MALE}|{_EITHER}".split("|"):
        hint = hint | text.contains(title)
    return F.coalesce(F.when(hint, text.rlike(ENTITY)), F.lit(False))


def find_entities(text: Column) -> Column:
    """All entities of a text in order, as an array."""
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def entity_kind(match: Column) -> Column:
    """email, name, ip, account, token, secret or number."""
    return (
        F.when(match.contains("@"), "email")
        .when(match.rlike(rf"^(?:{_FEMALE}|{_MALE}|{_EITHER})\.? "), "name")
        .when(match.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip")
        .when(match.rlike("^[A-Z]{2}[0-9]{2}[0-9 ]+$"), "account")
        .when(match.rlike("^(?:[A-Za-z]+[_-])+[A-Za-z0-9]+$|^AKIA"), "token")
        .when(match.rlike("^[0-9a-fA-F]{32,}$") & match.rlike("[a-fA-F]"), "secret")
        .otherwise("number")
    )


def entity_value(match: Column) -> Column:
    """What makes two mentions the same entity.

    A surname, a number's digits, a bank account's country and digits, a token
    as it is, else the text in lower case.
    """
    surname = F.regexp_extract(match, r"([^ ]+)$", 1)
    kind = entity_kind(match)
    return (
        F.when(kind == "name", F.lower(surname))
        .when(kind == "number", _digits(match))
        .when(kind == "account", F.replace(match, F.lit(" ")))
        .when(kind == "token", match)
        .otherwise(F.lower(match))
    )


def given_name(match: Column) -> Column:
    """The first given name of a mention in lower case; empty if it has none."""
    given = F.lower(F.regexp_extract(match, r"^[^ ]+ ([^ ]+) ", 1))
    return F.when(entity_kind(match) == "name", given).otherwise("")


def _with_gender(mentions: DataFrame) -> DataFrame:
    """``mentions`` (mention, value, given) with ``gender``, f or m.

    The form of address tells it. After Dr or Prof it is what most other forms
    of address say of the same full name, else of the same given name, else
    what the given name's ending suggests.
    """
    own = F.when(F.col("mention").rlike(rf"^(?:{_FEMALE})\b"), 1).when(F.col("mention").rlike(rf"^(?:{_MALE})\b"), -1)
    told = mentions.withColumn("own", own)
    full = told.where("own is not null and given != ''").groupBy("given", "value").agg(F.sum("own").alias("by_full"))
    names = full.groupBy("given").agg(F.sum("by_full").alias("by_given"))
    ending = F.when(F.col("given").rlike("[aа]$"), 1).otherwise(-1)
    says = F.coalesce("own", *[F.when(F.col(c) != 0, F.col(c)) for c in ("by_full", "by_given")], ending)
    unsure = told.where("own is null and given != ''").join(full, ["given", "value"], "left").join(names, "given", "left")
    sure = told.where("own is not null or given = ''").withColumns({c: F.lit(None).cast("long") for c in ("by_full", "by_given")})
    return sure.unionByName(unsure).withColumn("gender", F.when(says > 0, "f").otherwise("m")).drop("own", "by_full", "by_given")


def _pick(choices: tuple[str, ...], digest: Column, at: int) -> Column:
    """One of the choices by the two hexadecimal digits of ``digest`` from ``at`` on."""
    number = F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, choices)), number % len(choices) + 1)


def _checksum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def _given(kind: Column, value: Column, attempt: Column, digest: Column) -> Column:
    """A surrogate given name: a common one at first, then one of many made of syllables."""
    chosen = F.lit(None).cast("string")
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    for (g, s), names in _GIVEN.items():
        parts = (*_SURNAME[s][:2], _SURNAME[s][1], _GIVEN_END[g, s])
        built, second = (F.concat(*[_pick(part, digest, at + 4 * i) for i, part in enumerate(parts)]) for at in (1, 20))
        name = F.when(attempt == 0, _pick(names, digest, 1)).when(attempt < 3, built).otherwise(F.concat_ws("-", built, second))
        chosen = F.when((kind == f"given {g}") & (script == s), name).otherwise(chosen)
    return chosen


def _derive(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate core of an entity: a surname, a given name, an address, or digits as many as its own."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256)
    stream = F.translate(F.concat(digest, F.sha2(digest, 256), F.sha2(F.concat(digest, F.lit("+")), 256)), "abcdef", "012345")
    size = F.length(value)
    blank = F.concat(F.substring(stream, 1, 200).substr(F.lit(1), size - 1), F.lit("0"))
    last = (_checksum(value) - _checksum(blank) + 10) % 10
    number = F.concat(blank.substr(F.lit(1), size - 1), last.cast("string"))
    # Bank accounts: country and check digits, moved to the end, leave 1 when divided by 97.
    letters = [F.ascii(F.substring(value, at, 1)) - 55 for at in (1, 2)]
    account = F.substring(stream, 1, 200).substr(F.lit(1), size - 4)
    rest = F.concat(account, *[F.greatest(x, F.lit(10)).cast("string") for x in letters], F.lit("00")).try_cast("decimal(38,0)") % 97
    account = F.concat(F.lpad((98 - rest).cast("int").cast("string"), 2, "0"), account)
    token = F.concat(F.regexp_extract(value, "^(AKIA|.*[_-])", 1), digest, F.sha2(digest, 256)).substr(F.lit(1), size)
    # Later attempts join two and more surnames, so there is always another one.
    surnames = {
        script: F.concat(*[_pick(part, digest, 1 + 4 * i) for i, part in enumerate(parts)], F.when(attempt > 1, F.concat(F.lit("-"), *[_pick(part, digest, 20 + 4 * i) for i, part in enumerate(parts)])).otherwise(""), F.when(attempt > 3, F.concat(F.lit("-"), *[_pick(part, digest, 40 + 4 * i) for i, part in enumerate(parts)])).otherwise(""))
        for script, parts in _SURNAME.items()
    }
    # Addresses from 240.0.0.0 on are reserved and belong to nobody.
    octets = [F.conv(F.concat(F.lit("f"), F.substring(digest, 7, 1)), 16, 10)]
    octets += [F.conv(F.substring(digest, at, 2), 16, 10) for at in (1, 3, 5)]
    return (
        F.when(kind == "email", F.concat(F.lit("user."), F.substring(digest, 1, 12), F.lit("@example.org")))
        .when((kind == "name") & value.rlike(r"\p{IsCyrillic}"), surnames["cyrillic"])
        .when(kind == "name", surnames["latin"])
        .when(kind.startswith("given "), _given(kind, value, attempt, digest))
        .when(kind == "account", account)
        .when(kind == "token", token)
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "secret", F.concat(digest, F.sha2(digest, 256)).substr(F.lit(1), size))
        .otherwise(number)
    )


def assign_surrogates(entities: DataFrame, key: str, attempts: int = 20) -> DataFrame:
    """A surrogate core for every distinct entity (kind, value), different for different ones.

    A core that two entities share goes to the smaller; a core that the corpus
    has as an entity goes to none. The others are derived anew until none is
    left, which takes few turns, as cores are spread over far more values than
    there are entities. Where a corpus uses up nearly all numbers of a length,
    what is left after ``attempts`` turns may share its core.
    """
    left = stored(entities.select("kind", "value").distinct(), "entities")
    known = left.select("kind", F.lower("value").alias("lowered"))
    done = None
    for attempt in range(attempts):
        tried = left.withColumn("core", _derive(F.col("kind"), F.col("value"), F.lit(attempt), key))
        tried = tried.withColumn("lowered", F.lower("core")).join(known, ["kind", "lowered"], "left_anti")
        if done is not None:
            tried = tried.join(done.select("kind", "core"), ["kind", "core"], "left_anti")
        first = tried.groupBy("kind", "core").agg(F.min("value").alias("value"))
        won = stored(first.select("kind", "value", "core"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = stored(left.join(won, ["kind", "value"], "left_anti"), "entities")
        if left.isEmpty():
            return done
    return done.unionByName(left.withColumn("core", _derive(F.col("kind"), F.col("value"), F.lit(attempts), key)))


def _render(match: Column, core: Column, given: Column) -> Column:
    """The surrogate as the mention has it: format, letter case and form of address.

    ``given`` is the surrogate of its given name, null if it has none.
    """
    kind = entity_kind(match)
    places = F.split(match, "")
    # The n-th digit of the mention is replaced by the n-th of the core.
    filled = F.aggregate(
        places,
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda state, char: F.when(
            char.rlike("[0-9]"),
            F.struct(F.concat(state["text"], core.substr(state["next"], F.lit(1))).alias("text"), (state["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(state["text"], char).alias("text"), state["next"].alias("next"))),
        lambda state: state["text"],
    )
    upper = (F.upper(match) == match) & (F.lower(match) != match)
    # An initial stays one.
    given = F.when(match.rlike(r"^[^ ]+ \p{Lu}\. "), F.concat(F.substring(given, 1, 1), F.lit("."))).otherwise(given)
    name = F.concat_ws(" ", F.regexp_extract(match, "^([^ ]+) ", 1), given, core)
    name = F.when(upper, F.upper(name)).otherwise(name)
    return F.when(kind == "name", name).when(kind == "token", core).when(kind.isin("number", "account"), filled).when(upper, F.upper(core)).otherwise(core)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in place of all entities in ``text``; other columns and rows stay.

    ``key`` is the secret that surrogates are derived from: with the same key
    they are the same in every run, without it they can't be traced back.
    Null and empty texts stay as they are, equal texts stay equal, and rows
    with null or repeated doc_ids are treated like any other. Other columns may
    have any names. An empty table gives an empty result.

    Texts without an entity, nearly all, are passed on without meeting other
    rows. The others are joined to their own surrogates by a digest of the
    text, so a text that a third of all rows share is looked up once.
    """
    digest, found_here = free_name(docs, "text_digest"), free_name(docs, "surrogates")
    clean = docs.where(~has_entity(F.col("text")))
    marked = docs.where(has_entity(F.col("text"))).withColumn(digest, F.md5("text"))
    mention = F.col("mention")
    mentions = stored(
        marked.select(F.col(digest).alias("digest"), F.explode(F.array_distinct(find_entities(F.col("text")))).alias("mention")).distinct(),
        "mentions",
    ).withColumns({"kind": entity_kind(mention), "value": entity_value(mention), "given": given_name(mention)})
    given_kind = F.concat(F.lit("given "), F.col("gender"))
    # Mentions without a given name keep their value here, so that no single key holds them all.
    mentions = _with_gender(mentions).withColumns(
        {
            "given_kind": F.when(F.col("given") != "", given_kind).otherwise("none"),
            "given_value": F.when(F.col("given") != "", F.col("given")).otherwise(F.col("value")),
        }
    )
    mentions = stored(mentions.drop("given", "gender"), "mentions")
    given_names = mentions.where("given_kind != 'none'").select(F.col("given_kind").alias("kind"), F.col("given_value").alias("value"))
    cores = assign_surrogates(mentions.select("kind", "value").unionByName(given_names), key)
    given_cores = cores.where(F.col("kind").startswith("given ")).select(
        F.col("kind").alias("given_kind"), F.col("value").alias("given_value"), F.col("core").alias("given_core")
    )
    # Name and surname without the form of address, longer ones first, for the rest of the text.
    surrogate = _render(mention, F.col("core"), F.col("given_core"))
    bare = [F.struct(F.regexp_extract(c, pattern, 1).alias("plain"), F.regexp_extract(surrogate, pattern, 1).alias("surrogate")) for c in (mention,) for pattern in (r"^[^ ]+ (.+ [^ ]+)$", r"([^ ]+)$")]
    bare = F.when(F.col("kind") == "name", F.filter(F.array(*bare), lambda name: F.length(name["plain"]) > 2))
    replaced = (
        mentions.join(cores, ["kind", "value"])
        .join(given_cores, ["given_kind", "given_value"], "left")
        .select("digest", F.struct("mention", surrogate.alias("surrogate")).alias("pair"), F.coalesce(bare, F.array()).alias("bare"))
        .groupBy(F.col("digest").alias(digest))
        .agg(
            F.struct(
                F.map_from_entries(F.collect_list("pair")).alias("mentions"),
                F.reverse(F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_list("bare"))), lambda n: F.struct(F.length(n["plain"]).alias("size"), n["plain"].alias("plain"), n["surrogate"].alias("surrogate"))))).alias("names"),
            ).alias(found_here)
        )
    )
    between = F.split("text", ENTITY, -1)

    def unnamed(plain: Column) -> Column:
        whole_word = lambda name: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), name["plain"], F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.aggregate(F.col(found_here)["names"], plain, lambda text, name: F.regexp_replace(text, whole_word(name), name["surrogate"]))

    pieces = F.zip_with(
        between,
        find_entities(F.col("text")),
        lambda plain, found: F.concat(unnamed(plain), F.coalesce(F.col(found_here)["mentions"][found], F.lit(""))),
    )
    return clean.unionByName(
        marked.join(replaced, digest).withColumn("text", F.array_join(pieces, "")).select(*docs.columns)
    )


def run_surrogates(spark: SparkSession, tables_dir: str, key: str = "matrika") -> DataFrame:
    """doc_id and text of all documents with surrogates in place of personal data and secrets."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
