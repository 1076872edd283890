"""Push ingest: logger ``key=value`` messages to typed observation rows.

A logger message is one UTF-8 body such as ``BattV=13.1,AirT_C=21.5,RH=48``.
Validation is all-or-nothing per message and the first faulty token from the
left decides the error code:

* ``bad_encoding``: the body is not valid UTF-8;
* ``bad_token``: a comma-separated token does not hold exactly one ``=``
  (an empty body, a trailing or doubled comma all fail);
* ``bad_number``: a key of the field dictionary carries a value that is not a
  Python float literal.

Keys match the dictionary exactly (case and spaces included); other keys are
ignored without reading their values. A repeated key keeps its last value.
Accepted messages get the 28 measures (NULL when not reported, NaN kept), the
dew point from vapour pressure and the arrival time truncated to the second.

Everything is a narrow projection over higher-order array functions: the
operator never shuffles and runs no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from cirrus import schemas
from cirrus.functions.meteo import dewpoint
from cirrus.functions.numbers import FLOAT_LITERAL, normalized_literal, parse_normalized
from cirrus.functions.text import py_strip, utf8_or_null
from cirrus.functions.timecols import utc_second

BAD_ENCODING = "bad_encoding"
BAD_TOKEN = "bad_token"
BAD_NUMBER = "bad_number"


def _field_map(mapping: tuple[tuple[str, str], ...]) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping for x in pair])


def decode_payloads(df: DataFrame, body: str = "body", out: str = "message") -> DataFrame:
    """Add ``out``: the body as strict UTF-8 with outer white space removed.

    ``out`` is NULL when the bytes are not valid UTF-8 (or the body is NULL).
    """
    return df.withColumn(out, py_strip(utf8_or_null(F.col(body))))


def token_array(message: Column, mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> Column:
    """Tokens of a decoded message, left to right, as structs (see :func:`split_tokens`)."""
    return split_tokens(F.split(message, ",", -1), mapping)


def split_tokens(texts: Column, mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> Column:
    """The parts between a message's commas as structs.

    Each struct holds ``pos`` (from 1), ``ok`` (exactly one ``=``), ``key`` and
    ``value`` (raw text around the ``=``, NULL unless ``ok``), ``column``
    (the observation column of ``key``, NULL for unknown keys) and ``norm``
    (the normalised number text of a mapped value, else NULL).
    """
    lookup = _field_map(mapping)

    def one(tok: Column, i: Column) -> Column:
        # Exactly one "=": the text loses one character when "=" is removed.
        ok = (F.length(tok) - F.length(F.replace(tok, F.lit("="), F.lit("")))) == 1
        key = F.when(ok, F.substring_index(tok, "=", 1))
        value = F.when(ok, F.substring_index(tok, "=", -1))
        return F.struct(
            (i + 1).alias("pos"),
            ok.alias("ok"),
            key.alias("key"),
            value.alias("value"),
            F.try_element_at(lookup, key).alias("column"),
        )

    def normalise(t: Column) -> Column:
        return t.withField("norm", F.when(t["column"].isNotNull(), normalized_literal(t["value"])))

    return F.transform(F.transform(texts, one), normalise)


def parse_pairs(df: DataFrame, message: str = "message", out: str = "tokens",
                mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """Add ``out``, the token array of ``message`` (see :func:`token_array`)."""
    return df.withColumn(out, token_array(F.col(message), mapping))


def first_error(message: Column, tokens: Column) -> Column:
    """Error code of a message, or NULL when it is accepted."""
    codes = F.transform(
        tokens,
        lambda t: F.when(~t["ok"], F.lit(BAD_TOKEN)).when(
            t["column"].isNotNull() & ~t["norm"].rlike(FLOAT_LITERAL), F.lit(BAD_NUMBER)
        ),
    )
    return F.when(message.isNull(), F.lit(BAD_ENCODING)).otherwise(
        F.get(F.filter(codes, lambda c: c.isNotNull()), 0)
    )


# Fast path. Most messages are well formed with plain decimal values; for
# them two compiled regular expressions decide acceptance and two
# alternation-free extractions list keys and values, with no per-token
# lambda. Every other message takes the exact token-by-token path above.
_WELL_FORMED = r"^[^,=]*+=[^,=]*+(?:,[^,=]*+=[^,=]*+)*+$"
_PLAIN_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def _fast_checks(message: Column, mapping: tuple[tuple[str, str], ...]) -> Column:
    keys = "|".join(re.escape(k) for k, _ in mapping)
    # A leading comma lets every pattern start with a literal instead of "(?:^|,)".
    not_plain = rf",(?:{keys})=(?!{_PLAIN_NUMBER}(?:,|$))"
    return message.rlike(_WELL_FORMED) & ~F.concat(F.lit(","), message).rlike(not_plain)


def _fast_pairs(message: Column, mapping: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """Keys and values of a well-formed message, last occurrence first.

    Every token of such a message holds exactly one "=", so one pattern
    without alternation finds all keys and another all values, aligned.
    """
    framed = F.concat(F.lit(","), message)
    found_keys = F.reverse(F.regexp_extract_all(framed, F.lit(r",([^,=]*+)="), 1))
    found_values = F.reverse(F.regexp_extract_all(framed, F.lit(r",[^,=]*+=([^,]*+)"), 1))
    return found_keys, found_values


def _fast_value(keys: Column, values: Column, key: str) -> Column:
    # array_position is 1-based and 0 when absent; get() gives NULL out of range.
    return F.get(values, F.array_position(keys, F.lit(key)) - 1).try_cast("double")


def _slow_value(tokens: Column, name: str) -> Column:
    hits = F.filter(tokens, lambda t: t["column"] == F.lit(name))
    return parse_normalized(F.try_element_at(hits, F.lit(-1))["norm"])


def ingest_posts(posts: DataFrame, mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """Validate and type logger messages; one output row per input row.

    Input columns: ``payload_id``, ``station_id``, ``received_at``, ``body``.
    Output: the observation columns plus ``status`` (``ok``/``error``) and
    ``error_code``. Rejected rows keep only ``payload_id`` and
    ``station_id``. Callers drop repeated payload rows before or after.
    """
    measures = tuple(c for _, c in mapping)
    decoded = posts.select("payload_id", "station_id", "received_at", "body").transform(decode_payloads)
    staged = decoded.withColumn("fast", F.coalesce(_fast_checks(F.col("message"), mapping), F.lit(False)))
    # The token array exists only for messages the fast check could not settle.
    fast_keys, fast_values = _fast_pairs(F.col("message"), mapping)
    tokenized = staged.select(
        "*",
        F.when(~F.col("fast"), token_array(F.col("message"), mapping)).alias("tokens"),
        F.when(F.col("fast"), fast_keys).alias("fast_keys"),
        F.when(F.col("fast"), fast_values).alias("fast_values"),
    )
    fast = F.col("fast")
    error = F.when(fast, F.lit(None).cast("string")).otherwise(first_error(F.col("message"), F.col("tokens")))
    # The parse results come out of a generator, so filters on the outcome
    # (accepted or rejected) stay above it instead of re-running the parse.
    parsed = F.struct(
        error.alias("error_code"),
        *[
            F.when(fast, _fast_value(F.col("fast_keys"), F.col("fast_values"), key))
            .otherwise(_slow_value(F.col("tokens"), name))
            .alias(name)
            for key, name in mapping
        ],
    )
    # The struct is built in a projection (compiled code); the generator only
    # unpacks the finished column.
    fenced = tokenized.select("payload_id", "station_id", "received_at", parsed.alias("parsed"))
    wide = fenced.select("payload_id", "station_id", "received_at", F.inline(F.array(F.col("parsed"))))
    accepted = F.col("error_code").isNull()
    vp = dewpoint(F.col("vp")) if "vp" in measures else F.lit(None).cast("double")
    return wide.select(
        "payload_id",
        "station_id",
        *[
            (F.when(accepted, F.col(c)) if c in measures else F.lit(None).cast("double")).alias(c)
            for c in schemas.MEASURES
        ],
        F.when(accepted, vp).alias("dewpoint_temp"),
        F.when(accepted, utc_second(F.col("received_at"))).alias("timestamp_utc"),
        F.when(accepted, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "error_code",
    )


def accepted_rows(ingested: DataFrame) -> DataFrame:
    """Accepted messages as observation rows (the observation table's columns)."""
    return ingested.filter(F.col("status") == "ok").select(*schemas.OBSERVATION_COLUMNS)


def rejected_rows(ingested: DataFrame) -> DataFrame:
    """Rejected messages with their error code, for the quarantine table."""
    return ingested.filter(F.col("status") == "error").select("payload_id", "station_id", "error_code")


def error_codes(posts: DataFrame, body: str = "body", out: str = "error_code",
                mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """Add ``out``: the validation outcome of each message (NULL when accepted).

    Messages that pass the fast check are accepted without building their
    token array; only the others are examined token by token.
    """
    cols = posts.columns
    decoded = posts.withColumn("__message", py_strip(utf8_or_null(F.col(body))))
    message = F.col("__message")
    staged = decoded.withColumn("__fast", F.coalesce(_fast_checks(message, mapping), F.lit(False)))
    code = F.when(F.col("__fast"), F.lit(None).cast("string")).otherwise(
        first_error(message, token_array(message, mapping))
    )
    return staged.select(*[F.col(c) for c in cols], code.alias(out))


def post_tokens(posts: DataFrame, keep: tuple[str, ...] = (),
                mapping: tuple[tuple[str, str], ...] = schemas.FIELD_MAP) -> DataFrame:
    """Long form: one row per token of every decodable message.

    Columns ``payload_id, pos, token_ok, raw_key, raw_value, column_name``
    plus the ``keep`` columns of the message; messages that are not valid
    UTF-8 give no rows. The split is exploded first, so every per-token
    expression is an ordinary column inside whole-stage code generation.
    """
    tok = F.col("token")
    ok = (F.length(tok) - F.length(F.replace(tok, F.lit("="), F.lit("")))) == 1
    key = F.when(F.col("token_ok"), F.substring_index(tok, "=", 1))
    return (
        posts.select("payload_id", *keep, py_strip(utf8_or_null(F.col("body"))).alias("message"))
        .filter(F.col("message").isNotNull())
        .select("payload_id", *keep, F.posexplode(F.split(F.col("message"), ",", -1)).alias("p", "token"))
        .withColumn("token_ok", ok)
        .select(
            "payload_id",
            (F.col("p") + 1).cast("int").alias("pos"),
            "token_ok",
            key.alias("raw_key"),
            F.when(F.col("token_ok"), F.substring_index(tok, "=", -1)).alias("raw_value"),
            F.try_element_at(_field_map(mapping), key).alias("column_name"),
            *keep,
        )
    )
