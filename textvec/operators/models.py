"""Model interfaces and two small deterministic stand-in models.

A model is a picklable object shipped to the executors and loaded there once
per Python worker:

* an **encoder** has ``name``, ``dim`` and ``encode(texts) -> ndarray[n, dim]``;
* a **classifier** has ``name`` and ``predict(texts) -> list[list[(label, score)]]``
  with the best class first.

Users bring their own trained models with the same methods (an optional
``load()`` returns the ready model and runs once per worker). The two models
here are fast, dependency-free stand-ins used to test the pipelines; they do
not reproduce a pretrained model's vectors or labels.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import Protocol, Sequence

import numpy as np

# Tokens: one CJK ideograph, or a run of ASCII digits, ASCII lower-case letters
# and Latin letters from ß to ɏ (applied to lower-cased text).
TOKEN_PATTERN = re.compile(r"[一-鿿]|[0-9a-zß-ɏ]+")

# Tokens whose slot an encoder remembers, about 30 MB for each worker.
CACHED_TOKENS = 100_000


class Encoder(Protocol):
    name: str
    dim: int

    def encode(self, texts: Sequence[str]) -> np.ndarray: ...


class Classifier(Protocol):
    name: str

    def predict(self, texts: Sequence[str]) -> list[list[tuple[str, float]]]: ...


def tokens(text: str) -> list[str]:
    """All token matches of the lower-cased text, repeats kept, in order."""
    return TOKEN_PATTERN.findall(text.lower())


class HashingEncoder:
    """Feature-hashing encoder (Weinberger et al., 2009).

    Each distinct token ``w`` of the lower-cased text is hashed with MD5; with
    ``h`` the value of the first 8 hex digits, ``1 - 2 * (h % 2)`` is added to
    element ``(h // 2) % dim``. The vector is then scaled to unit length unless
    it is all zeros.
    """

    def __init__(self, dim: int = 768, name: str | None = None):
        self.dim = dim
        self.name = name or f"hashing_{dim}"
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            hit = ((h // 2) % self.dim, float(1 - 2 * (h % 2)))
            if len(self._cache) < CACHED_TOKENS:
                self._cache[token] = hit
        return hit

    def encode_one(self, text: str) -> np.ndarray:
        vec = np.zeros(self.dim, dtype=np.float64)
        for tok in set(tokens(text)):
            slot, sign = self._slot(tok)
            vec[slot] += sign
        norm = math.sqrt(float(np.dot(vec, vec)))
        return vec / norm if norm > 0 else vec

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            out[i] = self.encode_one(t)
        return out


# Function words whose share of a text's tokens marks it as English copy.
LEXICON_WORDS = ("the", "and", "of")


class LexiconClassifier:
    """Two-class classifier from the share of a few function words.

    ``share`` is the fraction of tokens (repeats kept) that are one of the
    lexicon words, 0 for a text without tokens; ``p = 1 / (1 + exp(4.1 - 80 *
    share))``. The label is ``'0'`` when ``p >= 0.5`` and ``'1'`` otherwise,
    with score ``max(p, 1 - p)``; the other class follows with the rest.
    """

    def __init__(self, words: Sequence[str] = LEXICON_WORDS, slope: float = 80.0, offset: float = 4.1,
                 name: str = "lexicon"):
        self.words = frozenset(words)
        self.slope = slope
        self.offset = offset
        self.name = name

    def predict_one(self, text: str) -> list[tuple[str, float]]:
        toks = tokens(text)
        share = (sum(1 for t in toks if t in self.words) / len(toks)) if toks else 0.0
        p = 1.0 / (1.0 + math.exp(self.offset - self.slope * share))
        label, other = ("0", "1") if p >= 0.5 else ("1", "0")
        score = max(p, 1.0 - p)
        return [(label, score), (other, 1.0 - score)]

    def predict(self, texts: Sequence[str]) -> list[list[tuple[str, float]]]:
        return [self.predict_one(t) for t in texts]


def ship_with_tasks(model: object) -> None:
    """Let executors unpickle ``model`` even when its class lives in the
    caller's own module (a script, a notebook helper, a test): such modules
    are pickled by value with the task. Installed packages are left alone."""
    import sys
    import sysconfig

    from pyspark import cloudpickle

    name = type(model).__module__
    module = sys.modules.get(name)
    path = getattr(module, "__file__", None) or ""
    installed = (sysconfig.get_paths()["purelib"], sysconfig.get_paths()["stdlib"])
    if module is None or name == "__main__" or not path or path.startswith(installed):
        return
    if name.split(".")[0] in sys.stdlib_module_names:
        return
    cloudpickle.register_pickle_by_value(module)


def _process_cache() -> dict:
    """A model cache that lives as long as the Python worker process.

    Task code is shipped by value, so every task gets fresh copies of this
    module's globals; the cache is kept on a small module registered in
    ``sys.modules`` instead, which reused workers keep between tasks.
    """
    import sys
    import types

    holder = sys.modules.get("_textvec_model_cache")
    if holder is None:
        holder = types.ModuleType("_textvec_model_cache")
        holder.models = {}
        sys.modules["_textvec_model_cache"] = holder
    return holder.models


def model_key(model: object) -> str:
    """A name for exactly this model: its class and a hash of its contents, weights in
    lists and arrays too, the same in every process."""
    from hashlib import sha256

    from pyspark import cloudpickle

    kind = type(model)
    # Sets have an order of their own in each process.
    held = {k: sorted(v, key=repr) if isinstance(v, (set, frozenset)) else v for k, v in vars(model).items()}
    return f"{kind.__module__}.{kind.__qualname__}-{sha256(cloudpickle.dumps(held)).hexdigest()}"


def loaded(model: object, key: str | None = None) -> object:
    """The ready-to-use model, loaded once per Python worker; ``key`` is its
    ``model_key``, which callers work out once before tasks are made.

    Models with a ``load()`` method are loaded on first use in each worker
    and kept for later tasks; an exception while loading propagates and fails
    the task (and so the job), unlike a failure on one row.
    """
    key = key or model_key(model)
    cache = _process_cache()
    ready = cache.get(key)
    if ready is None:
        load = getattr(model, "load", None)
        ready = load() if callable(load) else model
        if len(cache) > 8:
            cache.clear()
        cache[key] = ready
    return ready
