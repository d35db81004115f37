"""Match names typed by hand to known names within a few edits, without comparing all pairs.

An edit changes at most three of the three-letter pieces of a name, so at most
six different pieces of a name are missing from another one two edits away.  When
the pieces of both are put in one order, rare ones first, the first that they share
is therefore among the first seven of each, and only names that share such a piece
are compared.  Names of six pieces or fewer may share none; they are found by the
texts that remain when up to two letters are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nixtamal.functions.text import collapse_ws

EDITS = 2
PIECE = 3
FIRST_PIECES = EDITS * PIECE + 1


def comparable(name: Column | str) -> Column:
    """A name in one case and with single spaces, as it is compared."""
    # Upper case first, so that letters with two lower-case forms meet in one.
    folded = F.translate(F.lower(F.upper(collapse_ws(name))), "ς", "σ")
    return F.replace(folded, F.lit("ß"), F.lit("ss"))


def _pieces(form: Column) -> Column:
    """The different pieces of a name."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(form) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(form, i, F.lit(PIECE))))


def _without_letters(form: Column) -> Column:
    """A short name and what is left of it without one or two letters."""
    def less(texts: Column) -> Column:
        return F.flatten(F.transform(texts, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
        )))

    one = less(F.array(form))
    return F.array_distinct(F.concat(F.array(form), one, less(one)))


def _keys(forms: DataFrame, common: DataFrame) -> DataFrame:
    """(form, digits, key): what two names share when they are near; pieces that no known name has are the rarest."""
    pieces = forms.select("form", "digits", F.explode(_pieces(F.col("form"))).alias("piece"))
    ranked = pieces.join(common, "piece", "left").groupBy("form", "digits").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "piece"))).alias("pieces")
    )
    first = F.slice("pieces.piece", 1, FIRST_PIECES)
    left = F.transform(_without_letters(F.col("form")), lambda text: F.concat(F.lit("-"), text))
    keys = F.when(F.size("pieces") < FIRST_PIECES, F.concat(first, left)).otherwise(first)
    return ranked.select("form", "digits", F.explode(keys).alias("key"))


def closest_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """The known name with the fewest edits, at most EDITS, for each typed one.

    Both tables have one column, ``name``, without nulls or blanks.  Case and
    spacing don't count, accents do, and the digits of both names must be the
    same.  Of equally close names the first by code point wins.  Returns name,
    matched and edits for the names that have a match.
    """
    known = known.groupBy(comparable("name").alias("form")).agg(F.min("name").alias("matched"))
    forms = typed.distinct().select("name", comparable("name").alias("form"))
    same = forms.join(known, "form").select("name", "matched", F.lit(0).alias("edits"))

    digits = F.regexp_replace("form", "[^0-9]", "").alias("digits")
    wanted = forms.join(known, "form", "left_anti").select("form", digits).distinct()
    others = known.select("form", digits)
    common = others.select(F.explode(_pieces(F.col("form"))).alias("piece")).groupBy("piece").agg(F.count("*").alias("names"))
    pairs = _keys(wanted, common).join(_keys(others, common).withColumnRenamed("form", "known_form"), ["digits", "key"])
    near = F.abs(F.char_length("form") - F.char_length("known_form")) <= EDITS
    measured = pairs.where(near).select("form", "known_form").distinct().withColumn(
        "edits", F.levenshtein("form", "known_form", EDITS)
    ).where("edits >= 0")
    named = measured.join(known.withColumnRenamed("form", "known_form"), "known_form")
    best = named.groupBy("form").agg(F.min(F.struct("edits", "matched")).alias("best"))
    return same.unionByName(forms.join(best, "form").select("name", "best.matched", "best.edits"))
