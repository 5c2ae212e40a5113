"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is a row of units: runs of ASCII letters, and single other characters. Counting them
gives n, a hash of doc_id chooses two of the n + 1 places between them, and one pattern made for
the row, with the two distances as its quantifiers, captures what lies before, between and behind
the places. The quantifiers are possessive: a text has one way to be read as units, so nothing is
ever tried again, and the match needs no more memory for a long text than for a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
OWN = "fim"


def _draw(doc_id: Column, seed: int, i: int) -> Column:
    """The i-th of the numbers (0 to 2^32 - 1) that belong to a document."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Add the struct ``fim`` to every row: n (units), form, prefix, middle, suffix and output.

    Of 100 documents ``plain`` keep their text as it is, and so does every text that is empty or null
    (form ``plain``, empty output) or holds one of the marks; they have no parts. Of 100 others
    ``suffix_first`` put the suffix first (``spm``: <S>suffix<P>prefix<M>middle), the rest the
    prefix (``psm``: <P>prefix<S>suffix<M>middle). Parts can be empty. ``doc_id`` and ``seed`` alone
    decide on places and form, so rows that repeat a doc_id and text are treated alike; rows without
    doc_id share one draw. An earlier column ``fim`` is replaced, other columns stay as they are.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != OWN]).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(kept, text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), F.col("doc_id"))
    places = [F.pmod(_draw(F.col("doc_id"), seed, i), F.col("n") + 1) for i in (0, 1)]
    is_plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (_draw(F.col("doc_id"), seed, 2) % 100 >= 100 - plain)
    form = F.when(is_plain, "plain").when(_draw(F.col("doc_id"), seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    placed = counted.select("row", "text", "n", form.alias("form"), F.least(*places).alias("a"), F.greatest(*places).alias("b"))
    # No such text holds a mark, so the marks between the captured parts tell them apart.
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", F.col("a"), F.col("b") - F.col("a"))
    cut = placed.select("row", "text", "n", "form", F.when(F.col("form") != "plain", F.split(
        F.regexp_replace("text", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE)).alias("parts"))
    prefix, middle, suffix = (F.get("parts", F.lit(i)) for i in range(3))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    return cut.select("row.*", F.struct("n", "form", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"),
                                        output.alias("output")).alias(OWN))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, MARKS)  # the first is empty: an output begins with a mark
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "spm", F.concat(two, three, one)).otherwise(F.concat(one, three, two))


def middle_digest(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n, form, the lengths of prefix and middle in characters (null if plain), and the
    SHA-256 of the output and of the text restored from it."""
    made = fill_in_middle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), seed)
    restored = made.select("doc_id", "fim.*", restored_text(F.col("fim.output"), F.col("fim.form")).alias("restored"))
    return restored.select(
        "doc_id", "n", "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
