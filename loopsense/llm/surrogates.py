"""Replace personal data in texts with made-up values of the same kind, in Spark expressions only.

Found are e-mail addresses, IPv4 addresses, phone numbers with a country
code, payment card numbers and the words of names.  A name is recognised behind
a title; its words are then replaced wherever the same text repeats them with a
capital, with or without the title.  A name that a text never gives a title stays.

A surrogate depends only on the secret key and the entity's normal form: lower
case, digits without separators, each word of a name by itself.  So the same
person stays the same person in every text, however they are written, and the
surrogate keeps the entity's form:

* letters become letters of the same script, case and kind (vowel or
  consonant), digits become digits, everything else stays;
* names keep their title and each word's last letter, which carry the gender;
* e-mail addresses keep their top-level domain, phone numbers their country
  code, card numbers that pass the Luhn check still pass it, and IPv4
  addresses stay valid.

Distinctness is checked over all texts: if two entities got the same
surrogate, or one got another's real value, they are drawn again.  The few
redrawn entities are kept in a table and joined to the documents that hold them.
Every redraw of a name, address or phone number adds a character, so free ones never run out.

Null texts stay null and hold no entities.  Repeated rows each get a row.  An
empty table gives no rows.  A column ``n_entities`` is replaced; names that
begin with an underscore are taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopsense.llm.work import WorkFolder

_EDGE_BEFORE, _EDGE_AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
IPV4 = rf"{_EDGE_BEFORE}(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d){_EDGE_AFTER}"
PHONE = rf"(?<![\p{{L}}\p{{N}}+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}{_EDGE_AFTER}"
CARD = rf"{_EDGE_BEFORE}\d(?:[ -]?\d){{12,18}}{_EDGE_AFTER}"
_TITLES = "Mr|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Господин|Госпожа"
NAME = rf"{_EDGE_BEFORE}(?:{_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}{_EDGE_AFTER}"
ENTITY = f"{EMAIL}|{IPV4}|{PHONE}|{CARD}"

# Characters that may stand for each other.
_SMALL, _CAPITAL, _DIGITS = "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789"
ALPHABETS = [
    _DIGITS, "aeiou", _SMALL, "AEIOU", _CAPITAL,
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
# The same for scripts with many letters or a single case, as first and last character: Han, Hangul, the two kana,
# Arabic (two stretches) and its digits, Hebrew, Devanagari, Thai, Georgian and Armenian (two cases).
RANGES = ["一龥", "가힣", "ぁゖ", "ァヺ", "ءغ", "في", "٠٩", "את", "कह", "กฮ", "აჰ", "աֆ", "ԱՖ"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _draw(digest: Column, i: Column) -> Column:
    """The i-th number from 0 to 65,535 of a hexadecimal digest, which is used over again after 31."""
    return F.conv(F.substring(digest, i % 31 * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _character(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _substituted(entity: Column, digest: Column, kept: Column) -> Column:
    """Every letter and digit replaced by one of its alphabet, except at positions (from 0) for which ``kept`` is true.

    Letters of other scripts become Latin ones.
    """

    def one(char: Column, i: Column) -> Column:
        pick = lambda letters: F.substring(F.lit(letters), _draw(digest, i) % len(letters) + 1, F.lit(1))
        new = F.when(F.rlike(char, F.lit(r"\p{Lu}")), pick(_CAPITAL)).when(F.rlike(char, F.lit(r"\p{L}")), pick(_SMALL)).when(F.rlike(char, F.lit(r"\p{N}")), pick(_DIGITS)).otherwise(char)
        for first, last in reversed(RANGES):
            new = F.when(char.between(first, last), _character(_draw(digest, i) % (ord(last) - ord(first) + 1) + ord(first))).otherwise(new)
        for letters in reversed(ALPHABETS):
            new = F.when(F.contains(F.lit(letters), char), pick(letters)).otherwise(new)
        return F.when(kept(i), char).otherwise(new)

    return F.array_join(F.transform(F.split(entity, ""), one), "")


def _luhn_sum(number: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _card(entity: Column, digest: Column) -> Column:
    new = _substituted(entity, digest, lambda i: F.lit(False))
    body = F.substring(new, F.lit(1), F.char_length(new) - 1)
    check = F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_luhn_sum(entity) % 10 == 0, F.concat(body, check)).otherwise(new)


def normal_form(entity: Column) -> Column:
    """What all spellings of an entity have in common."""
    return (
        F.when(F.rlike(entity, F.lit(r"^\d+(\.\d+){3}$")), F.regexp_replace(entity, r"(?<!\d)0+(?=\d)", ""))
        .when(F.rlike(entity, F.lit(r"^\+?\d[^@\p{L}]*$")), F.regexp_replace(entity, r"[^+\d]", ""))
        .otherwise(F.lower(entity))
    )


def _with_separators(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced by ``digits`` in turn."""
    pieces = F.split(entity, r"\d", -1)
    return _once(digits, lambda new: F.array_join(F.transform(pieces, lambda piece, i: F.concat(piece, F.substring(new, i + 1, F.lit(1)))), ""))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity, which depends on nothing but the arguments and is the same for all its spellings."""
    digest = lambda normal: F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), normal), 512)
    return _once(normal_form(entity), lambda normal: _once(digest(normal), lambda drawn: _drawn(entity, normal, drawn, attempt)))


def _drawn(entity: Column, normal: Column, digest: Column, attempt: Column) -> Column:
    """The surrogate; a redrawn name, address or phone number also gets longer, because short ones have few others of their form."""
    size = F.char_length(entity)
    top_level = size - F.char_length(F.substring_index(entity, ".", -1)) - 1
    more = F.least(attempt, F.lit(100))
    letters = F.substring(F.translate(digest, _DIGITS, "ghijklmnop"), F.lit(1), more)
    mail = _substituted(entity, digest, lambda i: i >= top_level)
    mail = F.concat(F.substring_index(mail, "@", 1), letters, F.lit("@"), F.substring_index(mail, "@", -1))

    country = F.char_length(F.regexp_extract(normal, r"^\+(?:1|7|\d{2})", 0))
    phone = F.substring(_substituted(normal, digest, lambda i: i < country), F.lit(2), F.char_length(normal))
    digits = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(1), F.greatest(F.lit(0), more - 4))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(digest, i) % 254 + 1).cast("string")), ".")

    # New letters of a name stand before its last one and are like the one before that.
    body, last = F.substring(entity, F.lit(1), size - 1), F.substring(entity, size, F.lit(1))
    longer = F.concat(body, F.repeat(F.substring(entity, F.greatest(F.lit(1), size - 1), F.lit(1)), more))
    name = F.concat(_substituted(longer, digest, lambda i: F.lit(False)), last)
    return (
        F.when(F.contains(entity, F.lit("@")), mail)
        .when(F.startswith(entity, F.lit("+")), F.concat(_with_separators(entity, phone), digits))
        .when(F.rlike(entity, F.lit(r"^\d+(\.\d+){3}$")), address)
        .when(F.rlike(entity, F.lit(r"^\d")), _with_separators(entity, _card(normal, digest)))
        .otherwise(name)
    )


def _with_pattern(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_pattern``, which finds the entities of each text: those of ``ENTITY`` and the words of its names."""
    names = F.regexp_extract_all("text", F.lit(NAME), F.lit(0))
    words = F.flatten(F.transform(names, lambda name: F.split(F.regexp_replace(name, r"^\p{L}+\.? ", ""), "[ -]")))
    either = F.array_join(F.array_distinct(F.concat(words, F.transform(words, F.upper))), "|")
    return docs.withColumn("_pattern", F.when(either != "", F.concat(F.lit(f"{ENTITY}|{_EDGE_BEFORE}(?:"), either, F.lit(f"){_EDGE_AFTER}"))).otherwise(F.lit(ENTITY)))


def redrawn_entities(docs: DataFrame, key: str, work: WorkFolder) -> DataFrame:
    """``entity`` (in normal form) and ``attempt`` of those whose first surrogate was taken."""
    found = _with_pattern(docs.select("text")).select(F.explode(F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))).alias("entity"))
    found = found.select(normal_form(F.col("entity")).alias("entity")).distinct()
    drawn = work.store(found.select("entity", F.lit(0).alias("attempt"), surrogate(F.col("entity"), key, F.lit(0)).alias("surrogate")), "drawn-0")
    number = 0
    while True:
        number += 1
        # The smallest entity keeps a shared surrogate, unless it is somebody's real value.
        owner = drawn.groupBy("surrogate").agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").select("surrogate", "owner")
        real = drawn.select(F.col("entity").alias("surrogate")).join(drawn.select("surrogate").distinct(), "surrogate").withColumn("owner", F.lit(None).cast("string"))
        taken = work.store(owner.unionByName(real).groupBy("surrogate").agg(F.when(F.count("owner") == F.count(F.lit(1)), F.min("owner")).alias("owner")), f"taken-{number}")
        if taken.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = drawn.join(taken.withColumn("is_taken", F.lit(True)), "surrogate", "left")
        again = again.withColumn("attempt", F.col("attempt") + (F.coalesce("is_taken", F.lit(False)) & ~F.col("entity").eqNullSafe(F.col("owner"))).cast("int"))
        fresh = F.when(F.col("attempt") == 0, F.col("surrogate")).otherwise(surrogate(F.col("entity"), key, F.col("attempt")))
        drawn = work.store(again.select("entity", "attempt", fresh.alias("surrogate")), f"drawn-{number}")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities``, the number of replaced places (each word of a name is one)."""
    work = WorkFolder(docs.sparkSession, "surrogates")
    redrawn = work.store(redrawn_entities(docs, key, work), "redrawn")
    docs = _with_pattern(docs)
    entities = F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))
    # Which documents hold a redrawn entity, and which attempts those need.
    holding = docs.select("doc_id", F.explode(F.transform(entities, normal_form)).alias("entity")).join(redrawn, "entity").distinct()
    holding = holding.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts"))
    holding = work.store(holding, "holding").withColumnRenamed("doc_id", "_holder")
    found = docs.join(holding, F.col("doc_id").eqNullSafe(F.col("_holder")), "left").drop("_holder").withColumn("_found", entities)
    between = F.split("text", F.col("_pattern"), -1)
    new = F.transform("_found", lambda e: surrogate(e, key, F.coalesce(F.try_element_at("_attempts", normal_form(e)), F.lit(0))))
    text = F.array_join(F.transform(between, lambda piece, i: F.concat(piece, F.coalesce(F.get(new, i), F.lit("")))), "")
    text = F.when(F.size("_found") > 0, text).otherwise(F.col("text"))
    return found.withColumns({"text": text, "n_entities": F.coalesce(F.size("_found"), F.lit(0))}).drop("_found", "_pattern", "_attempts")
