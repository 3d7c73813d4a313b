"""Adapters for pretrained models exported to ONNX, run with onnxruntime.

``OnnxEncoder`` and ``OnnxClassifier`` follow the model interfaces of
``textvec.operators.models``: they are small picklable descriptions (file
paths and options) and load the tokenizer and the inference session once per
Python worker, in ``load()``. Point them at an exported sentence encoder (768
numbers per text for the article and copy collections) or a text classifier;
the embedding and classification jobs take them in place of the stand-ins.
onnxruntime and tokenizers are imported only when a model loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

import numpy as np


def _softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class _OnnxModel:
    model_path: str
    tokenizer_path: str
    max_length: int = 512
    batch_size: int = 32
    session: object | None = field(default=None, repr=False)
    tokenizer: object | None = field(default=None, repr=False)

    def load(self):
        """Open the tokenizer and the onnxruntime session (once per worker)."""
        if self.session is None:
            import onnxruntime

            self.session = onnxruntime.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_file(self.tokenizer_path)
        self.tokenizer.enable_truncation(self.max_length)
        self.tokenizer.enable_padding()
        return self

    def _feeds(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        encs = self.tokenizer.encode_batch(list(texts))
        ids = np.array([e.ids for e in encs], dtype=np.int64)
        mask = np.array([e.attention_mask for e in encs], dtype=np.int64)
        feeds = {"input_ids": ids, "attention_mask": mask}
        wanted = {i.name for i in self.session.get_inputs()}
        if "token_type_ids" in wanted:
            feeds["token_type_ids"] = np.array([e.type_ids for e in encs], dtype=np.int64)
        return {k: v for k, v in feeds.items() if k in wanted}

    def _batches(self, texts: Sequence[str]):
        for start in range(0, len(texts), self.batch_size):
            feeds = self._feeds(texts[start : start + self.batch_size])
            yield feeds, self.session.run(None, feeds)


@dataclass
class OnnxEncoder(_OnnxModel):
    """Sentence encoder: the first output is the token states
    ``[batch, tokens, dim]`` (pooled by ``pooling``: ``cls`` or ``mean``) or
    already pooled vectors ``[batch, dim]``. Vectors are returned as the model
    gives them unless ``normalize``."""

    name: str = "onnx_encoder"
    dim: int = 768
    pooling: str = "cls"
    normalize: bool = False

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        out = []
        for feeds, outputs in self._batches(list(texts)):
            states = np.asarray(outputs[0], dtype=np.float64)
            if states.ndim == 3:
                if self.pooling == "mean":
                    mask = feeds["attention_mask"][:, :, None].astype(np.float64)
                    states = (states * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1.0)
                else:
                    states = states[:, 0, :]
            if self.normalize:
                norms = np.linalg.norm(states, axis=1, keepdims=True)
                states = states / np.where(norms > 0, norms, 1.0)
            out.append(states)
        return np.concatenate(out) if out else np.zeros((0, self.dim))


@dataclass
class OnnxClassifier(_OnnxModel):
    """Text classifier: the first output is logits ``[batch, classes]``;
    predictions list every class with its softmax score, best first."""

    name: str = "onnx_classifier"
    labels: tuple[str, ...] = ("0", "1")

    def predict(self, texts: Sequence[str]) -> list[list[tuple[str, float]]]:
        preds = []
        for _, outputs in self._batches(list(texts)):
            probs = _softmax(np.asarray(outputs[0], dtype=np.float64))
            for row in probs:
                order = np.argsort(-row, kind="stable")
                preds.append([(self.labels[i], float(row[i])) for i in order])
        return preds
