"""Publishing keyed membership writes to a key-value store.

:func:`publish` sends one request per input row ``(key, members, ttl_seconds)`` from inside
Spark tasks: rows are hash-partitioned by key (so one key is written by one task), each task
sends requests from a small thread pool under its share of a global rate limit, with at most one
open client per thread, and retries a failed request up to ``max_attempts`` times with a back-off of
``1000 / attempts_left`` ms, reconnecting before each retry.  Every attempt becomes one row of
the returned *call log*, in the same shape as a store client's log
(``call_id, request_id, key, member, ttl_seconds, attempt, sent_at, elapsed_ms, reply, error``)
with the members also as an array,
so the request, summary and outcome-counter reports apply to it unchanged.

Writes are side effects: the call log must be materialised once (written to a table) and
all reports taken from that copy, so no recomputation repeats the writes.

A client is any object with ``add(key, members, ttl_seconds) -> [reserve, added, expire]``
and ``close()``; a client factory is a picklable callable returning one.
"""

from __future__ import annotations

import json
import threading
import time
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import ship_package

CALL_LOG_SCHEMA = ("call_id long, request_id long, key string, member string, ttl_seconds long, "
                   "attempt int, sent_at timestamp, elapsed_ms long, reply string, error string, "
                   "members array<string>")

#: Members that one command of a client adds; larger requests send several commands.
MEMBERS_PER_COMMAND = 1000


class RateLimiter:
    """At most ``rate`` acquisitions per second (a token bucket of one second's capacity)."""

    def __init__(self, rate: float | None):
        self.rate = rate
        self.lock = threading.Lock()
        self.tokens = rate or 0.0
        self.stamp = time.monotonic()

    def acquire(self) -> None:
        if not self.rate:
            return
        while True:
            with self.lock:
                now = time.monotonic()
                self.tokens = min(self.rate, self.tokens + (now - self.stamp) * self.rate)
                self.stamp = now
                if self.tokens >= 1:
                    self.tokens -= 1
                    return
                wait = (1 - self.tokens) / self.rate
            time.sleep(wait)


@dataclass(frozen=True)
class RedisBloomClient:
    """Factory for a Redis client writing into RedisBloom filters (needs the ``redis`` module).

    ``add`` reserves the filter when the key is new, adds the members, and extends the key's
    expiry only when the requested TTL is longer than what is left.  A new key always takes the
    requested TTL, so one whose lifetime is over expires at once.
    """

    host: str
    port: int = 6379
    password: str | None = field(default=None, repr=False)
    error_rate: float = 0.01
    capacity: int = 1

    def __call__(self):
        import redis

        conn = redis.Redis(host=self.host, port=self.port, password=self.password)
        error_rate, capacity = self.error_rate, self.capacity

        class _Client:
            def add(self, key, members, ttl_seconds):
                reserve = "NOT_CALLED"
                if not conn.exists(key):
                    reserve = conn.execute_command("BF.RESERVE", key, error_rate, capacity)
                    reserve = reserve.decode() if isinstance(reserve, bytes) else str(reserve)
                added = 0
                for start in range(0, len(members), MEMBERS_PER_COMMAND):
                    part = members[start:start + MEMBERS_PER_COMMAND]
                    added += sum(int(x) for x in conn.execute_command("BF.MADD", key, *part))
                left = conn.ttl(key)
                expire = 0
                if reserve != "NOT_CALLED" or left < ttl_seconds:
                    expire = int(conn.expire(key, ttl_seconds))
                return [reserve, added, expire]

            def close(self):
                conn.close()

        return _Client()


def publish(requests: DataFrame, client_factory, rate_per_second: float | None = None,
            max_attempts: int = 3, partitions: int | None = None, threads: int = 4) -> DataFrame:
    """Send every ``(request_id, key, members, ttl_seconds)`` row to the store; returns the call log.

    ``request_id`` identifies the request in the call log (for example a hash of the source
    row's id); ``rate_per_second`` is the limit for the whole job, split evenly over the tasks.
    """
    ship_package(requests.sparkSession)
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select(
        F.col("request_id").cast("long").alias("request_id"),
        "key", "members", F.col("ttl_seconds").cast("long").alias("ttl_seconds"),
    ).repartition(n, "key")
    per_task = None if not rate_per_second else rate_per_second / n
    attempts = max(max_attempts, 1)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiter = RateLimiter(per_task)
        task = TaskContext.get()
        base = ((task.partitionId() if task else 0) << 40)
        counter = [0]
        counter_lock = threading.Lock()
        idle: deque = deque()

        def next_call_id() -> int:
            with counter_lock:
                counter[0] += 1
                return base + counter[0]

        def one(request) -> list[dict]:
            request_id, key, members, ttl = request
            members = [str(m) for m in members]
            log = []
            try:
                client = idle.pop()
            except IndexError:
                client = None
            for attempt in range(1, attempts + 1):
                limiter.acquire()
                sent = datetime.now(timezone.utc)
                start = time.monotonic()
                entry = {"call_id": next_call_id(), "request_id": int(request_id), "key": key,
                         "member": ",".join(members), "ttl_seconds": int(ttl), "attempt": attempt,
                         "sent_at": sent, "elapsed_ms": None, "reply": None, "error": None,
                         "members": members}
                try:
                    if client is None:
                        client = client_factory()
                    reply = client.add(key, members, int(ttl))
                    entry["elapsed_ms"] = int((time.monotonic() - start) * 1000)
                    entry["reply"] = json.dumps(reply)
                    log.append(entry)
                    if _well_formed(reply):
                        break
                except Exception as exc:
                    entry["error"] = f"{type(exc).__name__}: {exc}"
                    log.append(entry)
                    if client is not None:
                        try:
                            client.close()
                        except Exception:
                            pass
                    client = None
                if attempt < attempts:
                    time.sleep(1.0 / (attempts - attempt))
            if client is not None:
                idle.append(client)
            return log

        try:
            with ThreadPoolExecutor(max_workers=max(threads, 1)) as pool:
                for pdf in batches:
                    requests_ = list(pdf.itertuples(index=False, name=None))
                    logs = list(pool.map(one, requests_))
                    out = [e for log in logs for e in log]
                    yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in CALL_LOG_SCHEMA.split(", ")])
        finally:
            for client in idle:
                client.close()

    return rows.mapInPandas(send, CALL_LOG_SCHEMA)


def _well_formed(reply) -> bool:
    return (isinstance(reply, (list, tuple)) and len(reply) >= 3 and isinstance(reply[0], str)
            and all(isinstance(x, int) and not isinstance(x, bool) for x in reply[1:3]))
