"""Language-model backends and the distributed call operator.

A backend turns one JSON request body into an HTTP status and a reply body.
``call_model`` runs it with ``mapInArrow``: each task opens one client, sends
its rows with bounded concurrency and returns one reply per row. The operator
is a separate plan node, so the optimizer never duplicates or re-evaluates it
the way it may re-evaluate an expression; callers store its output before
fanning out so each row is sent once per successful task.

Two backends ship with the library: ``HttpBackend`` speaks the generate
protocol of a local model server, and ``OfflineBackend`` is a deterministic
stand-in for dry runs and tests. The stand-in's labels are derived from a
hash of the text and say nothing about it.
"""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame

from feedworks.schemas import (
    APPROPRIATENESS_LABELS,
    CATEGORY_LABELS,
    SARCASM_LABELS,
    SENTIMENT_LABELS,
)
from feedworks.functions.prompt import FENCE, fenced_text


class TransportError(OSError):
    """The model could not be reached or did not answer in time.

    A subclass of the built-in ``OSError``, which is what operators catch: the
    library ships to executors by value, so a backend defined in another module
    may raise a copy of this class that is not the same object.
    """


class Backend:
    """One model endpoint. Subclasses implement ``send``; instances must pickle."""

    timeout_s: float = 100.0
    retries: int = 0

    def open(self) -> None:
        """Prepare a client; called once per task before any request."""

    def send(self, request: str) -> tuple[int, str]:
        raise NotImplementedError

    def call(self, request: str) -> tuple[int, str]:
        """``send`` with retries on transport errors (``OSError``) only; HTTP errors are replies."""
        attempt = 0
        while True:
            try:
                return self.send(request)
            except OSError:
                if attempt >= self.retries:
                    raise
                attempt += 1
                time.sleep(min(2.0**attempt, 30.0))


class HttpBackend(Backend):
    """POSTs the request body to ``{base_url}/api/generate`` and returns the raw reply."""

    def __init__(self, base_url: str, timeout_s: float = 100.0, retries: int = 0) -> None:
        self.url = base_url.rstrip("/") + "/api/generate"
        self.timeout_s = timeout_s
        self.retries = retries

    def send(self, request: str) -> tuple[int, str]:
        req = urllib.request.Request(
            self.url, data=request.encode("utf-8"), headers={"Content-Type": "application/json"}, method="POST"
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            raise TransportError(str(err)) from err


# Stand-in language labels.
OFFLINE_LANGUAGES = ["EN", "FR", "DE", "ES", "UNKNOWN"]


def _mixed_case(label: str, salt: int) -> str:
    return label.title() if salt % 2 else label.lower() if salt % 3 == 0 else label


class OfflineBackend(Backend):
    """Deterministic stand-in: a pure function of the fenced post text.

    With ``n`` the code-point length of the text: a body without ``response``
    when ``n % 29 == 0``; else a free-text answer when ``n % 31 == 0``; else a
    reasoning block, the end marker and five mixed-case labels, facet ``i``
    taking byte ``i`` of the text's MD5 modulo its vocabulary size.
    """

    model = "offline-stand-in"

    def __init__(self) -> None:
        self.calls = 0

    def answer(self, text: str) -> str:
        digest = hashlib.md5(text.encode("utf-8")).digest()
        vocabularies = [SENTIMENT_LABELS, OFFLINE_LANGUAGES, SARCASM_LABELS, CATEGORY_LABELS, APPROPRIATENESS_LABELS]
        return ";".join(_mixed_case(v[digest[i] % len(v)], digest[i + 5]) for i, v in enumerate(vocabularies))

    def send(self, request: str) -> tuple[int, str]:
        self.calls += 1
        prompt = json.loads(request).get("prompt", "")
        text = fenced_text(prompt) or ""
        n = len(text)
        reply: dict = {"model": self.model, "done": True}
        if n % 29 == 0:
            pass
        elif n % 31 == 0:
            reply["response"] = "I could not decide how to label this post."
        else:
            reply["response"] = f"<think>\nThe post has {n} characters.\n</think>\n\n{self.answer(text)}"
        return 200, json.dumps(reply)


REPLY_SCHEMA = "status_code int, body string"


def call_model(
    requests: DataFrame,
    backend: Backend,
    request_col: str = "request",
    keep: tuple[str, ...] = ("partition", "offset", "m_id"),
    on_error: str = "fail",
    concurrency: int = 4,
) -> DataFrame:
    """One model call per row of ``requests``; returns ``keep`` columns plus
    ``status_code`` and ``body``.

    ``on_error='fail'`` stops the job on a transport failure after the
    backend's retries; ``'null'`` keeps the row with null status and body.
    Concurrency per task is bounded; the number of tasks (set with
    ``repartition`` before the call) bounds the total load on the model.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    keep = tuple(keep)
    fields = [requests.schema[c] for c in keep]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", " + REPLY_SCHEMA
    selected = requests.select(*keep, request_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        backend.open()

        def one(req):
            if req is None:
                return None, None
            try:
                return backend.call(req)
            except OSError:
                if on_error == "null":
                    return None, None
                raise

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                reqs = batch.column(request_col).to_pylist()
                replies = list(pool.map(one, reqs))
                arrays = [batch.column(c) for c in keep]
                arrays.append(pa.array([r[0] for r in replies], type=pa.int32()))
                arrays.append(pa.array([r[1] for r in replies], type=pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "status_code", "body"])

    return selected.mapInArrow(run, out_schema)


__all__ = ["Backend", "HttpBackend", "OfflineBackend", "TransportError", "call_model", "FENCE"]
