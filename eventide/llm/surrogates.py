"""Personal data replaced by keyed surrogates, with Spark's own functions only.

Each detected entity gets a made-up value of its kind: a phone number stays a phone
number with its brackets and spaces, a woman's name stays a woman's name in its script.
The value follows from a secret key and the entity's plain form, so all mentions of one
person or number, however written, get the same surrogate in every document. Before the
texts are rewritten, all surrogates are compared with each other and with the entities
of the corpus: values that would make two entities one are drawn again.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, numbered, stored, text_or_empty

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = (
    ("Anna", "Maria", "Emma", "Laura", "Julia", "Sarah", "Sophie", "Elena", "Clara", "Lucia", "Mary", "Linda"),
    ("John", "Peter", "Thomas", "Daniel", "David", "Michael", "Paul", "Carlos", "Pierre", "Hans", "James", "Robert"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина"),
    ("Иван", "Пётр", "Сергей", "Дмитрий", "Алексей", "Николай"),
)
TITLES = r"Mr|Mrs|Ms|Miss|Herr|Frau|Señor|Señora|Monsieur|Madame|Господин|Госпожа"
GIVEN = "|".join(n for names in GIVEN_NAMES for n in names)
SYLLABLES = ("ba de fi go ku la me ni po ru sa te vi zo ha wen mar tol".split(), "ба де фи го ку ла ме ни по ру са те ви зо ха вен мар тол".split())

#: An entity begins where a word does. Runs are bounded or never given back, so long texts are read once.
BEGIN = r"(?<![^\s\"'(\[{<>=:,;|/])"
#: What each kind of entity looks like from there. Eight or nine digits alone are a date or an order, not a phone.
KINDS = {
    "email": r"[^\s@\"'()\[\]{}<>=:,;|/]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "social": r"\d{3}-\d{2}-\d{4}(?!\w)",
    "phone": r"(?!\d{8,9}(?!\w))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{3,4}(?!\w)",
    "secret": r"(?:[0-9a-fA-F]{32,}+|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}+)(?!\w)",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "person": rf"(?:(?:{TITLES})\.? (?:\p{{Lu}}\p{{Ll}}{{1,30}} )?|(?:{GIVEN}) )\p{{Lu}}\p{{Ll}}{{1,30}}(?!\p{{L}})",
}
#: Attempts at a free surrogate of the entity's own length.
SAME_LENGTH = 8
HEX = "^[0-9a-fA-F]+$"
#: All kinds in one pattern; the next character rules most of them out.
ENTITY = BEGIN + "(?:" + "|".join([
    "(?=[+(0-9])(?:" + "|".join(KINDS[k] for k in ("ip", "card", "social", "phone")) + ")",
    "(?=[0-9a-fA-Fgs])" + KINDS["secret"],
    r"(?=\p{Lu})(?:" + KINDS["account"] + "|" + KINDS["person"] + ")",
    KINDS["email"],
]) + ")"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _kind(entity: Column) -> Column:
    tests = [F.when(entity.rlike(f"^(?:{p})$"), k) for k, p in KINDS.items()]
    return F.coalesce(*tests)


def _plain(entity: Column, kind: Column) -> Column:
    """One form for all ways to write an entity; of a person, the family name. Capitals count in secrets that are not hex."""
    bare = F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    return (F.when(kind == "person", F.lower(F.substring_index(entity, " ", -1)))
            .when(kind.isin("email", "ip") | ((kind == "secret") & entity.rlike(HEX)), F.lower(entity))
            .when(kind == "secret", entity).otherwise(bare))


def _digest(key: str, kind: Column, plain: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, plain, attempt.cast("string")).cast("binary"), 512)


def _number(digest: Column, at: Column, below: int) -> Column:
    """A keyed number from 0 for a place of the entity."""
    return (F.conv(F.substr(digest, F.pmod(at, F.lit(31)) * 4 + 1, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(letters: str, digest: Column, at: Column) -> Column:
    return F.substr(F.lit(letters), _number(digest, at, len(letters)) + 1, F.lit(1))


def _family_name(plain: Column, digest: Column, attempt: Column) -> Column:
    """A name of made-up syllables in the script of ``plain``; each new attempt adds one."""
    parts = lambda script: F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.get(
        F.array(*[F.lit(s) for s in SYLLABLES[script]]), _number(digest, i, len(SYLLABLES[script])))), "")
    russian = F.concat(parts(1), F.when(plain.endswith("а"), "ва").otherwise("в"))
    return F.when(plain.rlike(r"\p{IsCyrillic}"), russian).otherwise(parts(0))


def _surrogate(plain: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """The plain form of the entity's surrogate.

    It is as long as the entity. Where a corpus uses up all values of that form, it gains a
    character with each attempt after ``SAME_LENGTH``.
    """
    more = lambda letters: F.array_join(F.transform(F.sequence(F.lit(0), F.greatest(attempt - SAME_LENGTH, F.lit(0))), lambda i: F.when(
        i > 0, _pick(letters, digest, i + 15)).otherwise("")), "")
    end = F.length(plain) - F.when(kind == "email", F.length(F.substring_index(plain, ".", -1))).otherwise(0)
    char = lambda c, i: (F.when(i >= end, c).when(c.rlike(r"\p{N}"), _pick("0123456789", digest, i))
                         .when(~c.rlike(r"\p{L}"), c)
                         .when(c.rlike(r"\p{IsCyrillic}"), _pick("абвгдежзиклмнопрстуфхцчшэюя", digest, i))
                         .when(c.rlike(r"\p{Lu}"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", digest, i))
                         .otherwise(_pick("abcdefghijklmnopqrstuvwxyz", digest, i)))
    hex_char = lambda c, i: F.when(c.rlike("[0-9]"), _pick("0123456789", digest, i)).otherwise(_pick("abcdef", digest, i))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, i, 254) + 1).cast("string")), ".")
    return (F.when(kind == "person", _family_name(plain, digest, attempt)).when(kind == "ip", address)
            .when((kind == "secret") & plain.rlike(HEX), F.array_join(F.transform(F.split(plain, ""), hex_char), ""))
            .when(kind == "email", F.concat(more("abcdefghijklmnopqrstuvwxyz"), F.array_join(F.transform(F.split(plain, ""), char), "")))
            .otherwise(F.concat(F.array_join(F.transform(F.split(plain, ""), char), ""), more("0123456789"))))


def _given_names(key: str) -> Column:
    """A map from each name to the next one of its list in the key's order: no two share a surrogate."""
    rings = [sorted(names, key=lambda n: sha256((key + n).encode()).digest()) for names in GIVEN_NAMES]
    return F.create_map(*[F.lit(n) for ring in rings for pair in zip(ring, ring[1:] + ring[:1], strict=True) for n in pair])


def _written(entity: Column, kind: Column, plain: Column, new: Column, key: str) -> Column:
    """``new`` in the way the entity was written: its separators, capitals and titles."""
    words = F.split(entity, " ")
    person = F.array_join(F.transform(words, lambda w, i: (
        F.when(i == F.size(words) - 1, F.initcap(new)).when(w.rlike(rf"^(?:{TITLES})\.?$"), w)
        .otherwise(F.coalesce(F.try_element_at(_given_names(key), w), F.initcap(_family_name(F.lower(w), _digest(key, kind, F.lower(w), F.lit(0)), F.lit(0))))))), " ")
    nth = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
    put = lambda c, i: (F.when(~c.rlike(r"[\p{L}\p{N}]") | ((i == 1) & entity.startswith("+")), c)
                        .when(c.rlike(r"\p{Lu}"), F.upper(F.substr(new, nth(i), F.lit(1)))).otherwise(F.substr(new, nth(i), F.lit(1))))
    secret = F.array_join(F.zip_with(F.split(entity, ""), F.split(new, ""), lambda c, n: F.when(c.rlike("[A-Z]"), F.upper(n)).otherwise(n)), "")
    return (F.when(kind == "person", person).when(kind.isin("email", "ip"), new).when(kind == "secret", secret)
            .otherwise(F.concat(F.array_join(F.transform(F.split(entity, ""), put), ""), F.substr(new, nth(F.length(entity)) + 1))))


def entities(text: Column) -> Column:
    """The entities of a text in order."""
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def clashing_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``kind, plain, attempt`` of entities whose first surrogate is taken, with the first free attempt.

    A surrogate is taken when another entity of the kind has it or is it. The entity that
    comes first keeps it; the others draw again until all values differ.
    """
    found = docs.select(F.explode(entities(text_or_empty(text))).alias("entity")).withColumn("kind", _kind(F.col("entity")))
    known = found.select("kind", _plain(F.col("entity"), F.col("kind")).alias("plain")).distinct().withColumn("attempt", F.lit(0))
    while True:
        kind, plain, attempt = F.col("kind"), F.col("plain"), F.col("attempt")
        known = stored(known.select("kind", "plain", "attempt", _let(
            _digest(key, kind, plain, attempt), lambda d: _surrogate(plain, kind, d, attempt)).alias("value")), "surrogates")
        values = known.select("kind", "value", "plain").unionByName(known.select("kind", F.col("plain").alias("value"), F.lit("").alias("plain")))
        taken = values.groupBy("kind", "value").agg(F.min("plain").alias("keeper"), F.count("*").alias("n")).where("n > 1")
        again = known.join(taken, ["kind", "value"], "left").withColumn("again", F.coalesce(F.col("keeper") != plain, F.lit(False)))
        if taken.isEmpty():
            return known.where("attempt > 0").select("kind", "plain", "attempt")
        known = again.select("kind", "plain", (attempt + F.col("again").cast("int")).alias("attempt"))


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str = "n_entities") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of entities in ``count``.

    Null texts stay null and have no entities; all other columns stay as they are, except
    one already named ``count``. Keep ``key`` secret and use it again for later batches of
    the same corpus.
    """
    clashes = stored(clashing_entities(docs, key, text), "surrogate-clashes")
    tries, row = free_name(docs, "attempts"), free_name(docs, "row_id")
    if clashes.isEmpty():
        rows = docs.withColumn(tries, F.create_map().cast("map<string,int>"))
    else:
        rows = numbered(docs, row)
        each = rows.select(row, F.explode(F.array_distinct(entities(text_or_empty(text)))).alias("entity")).withColumn("kind", _kind(F.col("entity")))
        held = each.select(row, "kind", _plain(F.col("entity"), F.col("kind")).alias("plain")).distinct().join(clashes, ["kind", "plain"])
        maps = held.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "plain"), "attempt"))).alias(tries))
        rows = rows.join(stored(maps, "surrogate-attempts"), row, "left")

    def new(entity: Column) -> Column:
        return _let(_kind(entity), lambda kind: _let(_plain(entity, kind), lambda plain: _let(
            F.coalesce(F.try_element_at(F.col(tries), F.concat_ws(":", kind, plain)), F.lit(0)), lambda attempt: _let(
                _let(_digest(key, kind, plain, attempt), lambda d: _surrogate(plain, kind, d, attempt)),
                lambda value: _written(entity, kind, plain, value, key)))))

    found, gaps = free_name(docs, "found"), free_name(docs, "gaps")
    rows = rows.withColumns({found: entities(F.col(text)), gaps: F.split(F.col(text), ENTITY, -1)})
    rewritten = F.array_join(F.zip_with(gaps, F.transform(found, new), lambda g, n: F.concat(g, F.coalesce(n, F.lit("")))), "")
    out = [rewritten.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != count]
    return rows.select(*out, F.coalesce(F.size(found), F.lit(0)).alias(count))
