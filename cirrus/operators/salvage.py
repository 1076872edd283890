"""Recovering the sound measurements of messages that the ingest rejects whole.

The raw bytes are split at commas before they are decoded, so a broken
character spoils its own token and no other. A token of digits only is the
end of a number written with a decimal comma: the token before it holds half a
value, and both are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus import schemas
from cirrus.functions.meteo import dewpoint
from cirrus.functions.numbers import FLOAT_LITERAL, parse_normalized
from cirrus.functions.text import PY_WHITESPACE, utf8_or_null
from cirrus.functions.timecols import utc_second
from cirrus.operators.ingest import error_codes, split_tokens


def raw_tokens(body: Column) -> Column:
    """The texts between the commas of ``body``, white space at both ends of the message removed.

    A token that is not valid UTF-8 is NULL.
    """
    # Latin-1 gives every byte a character of its own, so splitting loses none.
    pieces = F.split(F.decode(body, "ISO-8859-1"), ",", -1)
    texts = F.transform(pieces, lambda piece: utf8_or_null(F.encode(piece, "ISO-8859-1")))
    blank = F.lit(PY_WHITESPACE)
    texts = F.transform(texts, lambda text, i: F.when(i == 0, F.ltrim(text, blank)).otherwise(text))
    return F.transform(texts, lambda text, i: F.when(i == F.size(pieces) - 1, F.rtrim(text, blank)).otherwise(text))


def salvage(posts: DataFrame, mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """One observation row per rejected message with at least one sound measurement.

    ``posts`` holds each message once. Besides the observation columns, ``error_code`` says why
    the ingest rejected the message and ``n_lost`` how many of its tokens were lost: those that are no
    ``key=value`` pair, hold a bad number or are cut by a decimal comma.
    """
    rejected = error_codes(posts, mapping=mapping).filter(F.col("error_code").isNotNull())
    # A generator keeps the optimizer from splitting the message again for every column.
    split = rejected.withColumn("texts", F.explode(F.array(raw_tokens(F.col("body")))))

    def is_sound(token: Column, i: Column) -> Column:
        number = token["column"].isNull() | token["norm"].rlike(FLOAT_LITERAL)
        cut = F.get(F.col("texts"), i + 1).rlike(r"^[0-9]+\z")
        return F.coalesce(token["ok"] & number, F.lit(False)) & ~F.coalesce(cut, F.lit(False))

    sound = F.filter(split_tokens(F.col("texts"), mapping), is_sound)
    rows = split.select("*", F.explode(F.array(sound)).alias("sound")).filter(
        F.exists("sound", lambda t: t["column"].isNotNull())
    )

    def last_value(name: str) -> Column:
        return parse_normalized(F.try_element_at(F.filter("sound", lambda t: t["column"] == name), F.lit(-1))["norm"])

    known = {name for _, name in mapping}
    measures = [(last_value(c) if c in known else F.lit(None).cast("double")).alias(c) for c in schemas.MEASURES]
    wide = rows.select("payload_id", "station_id", "received_at", "error_code", "texts", "sound", *measures)
    return wide.select(
        "payload_id",
        "station_id",
        *schemas.MEASURES,
        dewpoint(F.col("vp")).alias("dewpoint_temp"),
        utc_second(F.col("received_at")).alias("timestamp_utc"),
        "error_code",
        (F.size("texts") - F.size("sound")).alias("n_lost"),
    )
