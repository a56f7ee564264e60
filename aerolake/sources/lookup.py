"""Airport lookups: one question per distinct code, spread over the cluster.

Two sources of replies share one interface -- a DataFrame of codes in, a DataFrame with
``icao_param``, ``http_status`` and ``body`` out:

* :func:`stored_replies` answers from replies stored earlier (a table of the
  service's answers); a code without a stored reply gets no row.
* :func:`fetch_replies` asks a live service from the executors, with a timeout for each
  request and a bounded number of them; a code that never gets an answer has a NULL one.

Remote calls inside a lazy plan would run again on every action, so callers store the
replies once (:func:`store_replies`) and derive both the airport table and the log from
that stored copy.
"""

from __future__ import annotations

import queue
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "icao_param string, attempts int, http_status int, body string"
BUSY = 429  # the service asks to come back later

# Asks for one code: (row of the codes, number of the request from 1, timeout in seconds) -> (HTTP
# status, body).  It may raise.  Address and credentials are the caller's, bound in the function.
Request = Callable[[dict[str, Any], int, float], tuple[int, str]]


def stored_replies(codes: DataFrame, service: DataFrame) -> DataFrame:
    """Replies for ``codes`` (column ``icao``) from a table of stored service answers."""
    return service.join(codes.select(F.col("icao").alias("icao_param")), "icao_param", "left_semi").select(
        "icao_param", "http_status", "body"
    )


def is_final(http_status: int | None) -> bool:
    """Whether a reply settles its question: not when the service is busy or has failed."""
    return http_status is not None and http_status != BUSY and http_status < 500


def _within(timeout_s: float, call: Callable[[], tuple[int, str]]) -> tuple[int, str]:
    """The call's result; raises what it raises, or ``queue.Empty`` when it takes too long.

    The call has a thread of its own, so one that hangs holds up nothing, not even the end of
    the process.
    """
    result: queue.SimpleQueue = queue.SimpleQueue()

    def run() -> None:
        try:
            result.put((call(), None))
        except Exception as error:
            result.put((None, error))

    threading.Thread(target=run, daemon=True).start()
    reply, error = result.get(timeout=timeout_s)
    if error is not None:
        raise error
    return reply


def ask(request: Request, row: dict[str, Any], timeout_s: float, max_attempts: int, backoff_s: float) -> tuple:
    """(code, attempts, http_status, body): the first final reply to the row's code, NULL without one."""
    for attempt in range(1, max_attempts + 1):
        if attempt > 1:
            time.sleep(backoff_s * 2 ** (attempt - 2))
        try:
            status, body = _within(timeout_s, lambda: request(row, attempt, timeout_s))
        except Exception:  # whatever went wrong, the next request may succeed
            continue
        if is_final(status):
            return row["icao"], attempt, int(status), body
    return row["icao"], max_attempts, None, None


def fetch_replies(
    codes: DataFrame,
    request: Request,
    partitions: int = 8,
    timeout_s: float = 10.0,
    max_attempts: int = 3,
    backoff_s: float = 0.5,
) -> DataFrame:
    """Ask the live service for each row of ``codes`` (column ``icao``, distinct).

    ``request`` gets the whole row, so further columns can carry what it needs for that code.
    A request that raises, takes longer than ``timeout_s`` or is answered with status 429 or
    from 500 on is repeated after a growing pause, up to ``max_attempts`` requests.  At most
    ``partitions`` requests run at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [ask(request, row, timeout_s, max_attempts, backoff_s) for row in batch.to_dict("records")]
            out = pd.DataFrame(replies, columns=["icao_param", "attempts", "http_status", "body"])
            yield out.astype({"http_status": "Int32"})

    return codes.repartition(partitions, "icao").mapInPandas(run, REPLY_SCHEMA)


def store_replies(replies: DataFrame) -> DataFrame:
    """Write the replies to the shared work folder, once, and read them from there.

    A written table is computed by one job, while a checkpoint may compute its rows twice and
    so send every request twice.
    """
    from aerolake.session import work_dir

    path = work_dir(replies.sparkSession, f"replies/{uuid.uuid4().hex}")
    replies.write.parquet(path)
    return replies.sparkSession.read.parquet(path)
