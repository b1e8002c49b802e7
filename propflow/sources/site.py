"""Requests to the listing site, made inside tasks.

The caller supplies the connection: ``get`` takes one request, a row as a dict, and returns the
status, an error text and the body, each of which may be None. It must be picklable. How many
requests run at once is bounded by the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Get = Callable[[dict], tuple[int | None, str | None, str | None]]

ANSWER = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
                       T.StructField("error", T.StringType()), T.StructField("payload", T.StringType())])


def ask_site(requests: DataFrame, get: Get) -> DataFrame:
    """Every request with its answer: fetched_at, status, error and payload.

    An exception becomes an answer without a status whose error is the exception's text, so no
    request ends the job or takes another one's answer with it."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, answers = [], []
            for request in batch.to_pylist():
                try:
                    answers.append(get(request))
                except Exception as err:
                    answers.append((None, str(err) or type(err).__name__, None))
                times.append(datetime.now(timezone.utc))
            status, error, payload = zip(*answers) if answers else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(times, pa.timestamp("us", "UTC")), pa.array(status, pa.int32()),
                 pa.array(error, pa.string()), pa.array(payload, pa.string())], [*batch.schema.names, *ANSWER.names])

    return requests.mapInArrow(ask, T.StructType([*requests.schema.fields, *ANSWER.fields]))


def filled(template: str, **values: Column) -> Column:
    """``template`` with each ``{name}`` replaced by the value of that name."""
    text = F.lit(template)
    for name, value in values.items():
        text = F.replace(text, F.lit("{" + name + "}"), value.cast("string"))
    return text
