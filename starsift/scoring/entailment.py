"""Zero-shot topic classification with a pretrained entailment model.

The review is the premise, and each topic is formatted into a hypothesis template. The topic's score is the
probability of entailment versus contradiction (Yin, Hay and Roth 2019, arXiv:1909.00161). Requires
``onnxruntime`` and ``tokenizers`` on the executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from starsift.scoring.inference import apply_model
from starsift.sources.files import distribute_to_executors


@dataclass(frozen=True)
class EntailmentScorer:
    """Topic scorer backed by the entailment model in the ``location`` directory.

    The directory contains a sequence classifier exported to ONNX: ``model.onnx``, ``tokenizer.json``, and a
    ``config.json`` whose ``id2label`` names the classes. A review that does not fit in ``max_tokens`` is split
    into overlapping windows, and each topic gets its maximum score across them. Inference costs far more than
    a shuffle, so the input is repartitioned into ``tasks`` partitions (default: ``spark.sql.shuffle.partitions``).
    """

    location: str
    hypothesis: str = "This review is about {}."
    max_tokens: int = 512
    tokens_per_call: int = 16_384
    tasks: int | None = None

    def __call__(self, df: DataFrame, topics: Sequence[str]) -> DataFrame:
        spark = df.sparkSession
        get_model_dir = distribute_to_executors(spark, self.location)
        hypotheses = [self.hypothesis.format(topic) for topic in topics]
        return apply_model(
            df.repartition(
                self.tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
            lambda: EntailmentModel.load(
                Path(get_model_dir()), hypotheses, self.max_tokens, self.tokens_per_call
            ),
            StructType([StructField("scores", ArrayType(DoubleType()))]),
        )


class EntailmentModel:
    """A loaded model that scores texts against fixed hypotheses. Each text is tokenized once."""

    def __init__(
        self,
        session,
        tokenizer,
        config: dict,
        hypotheses: Sequence[str],
        max_tokens: int,
        tokens_per_call: int,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        label_to_id = {
            label.lower(): int(index) for index, label in config["id2label"].items()
        }
        self._entailed = label_to_id["entailment"]
        self._contradicted = label_to_id[
            "contradiction" if "contradiction" in label_to_id else "not_entailment"
        ]
        self._padding = config.get("pad_token_id") or 0
        self._session = session
        self._tokenizer = tokenizer
        self._tokens_per_call = tokens_per_call
        self._frames = [
            _PairTemplate(tokenizer.encode("a", hypothesis))
            for hypothesis in hypotheses
        ]
        self._window = max_tokens - max(template.size for template in self._frames)
        if self._window < 1:
            raise ValueError(
                f"a hypothesis leaves no room for the review within {max_tokens} tokens"
            )

    @classmethod
    def load(
        cls,
        model_dir: Path,
        hypotheses: Sequence[str],
        max_tokens: int,
        tokens_per_call: int,
    ) -> "EntailmentModel":
        import onnxruntime
        from tokenizers import Tokenizer

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_dir / "model.onnx", options, providers=["CPUExecutionProvider"]
        )
        tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
        config = json.loads((model_dir / "config.json").read_text())
        return cls(session, tokenizer, config, hypotheses, max_tokens, tokens_per_call)

    def __call__(self, texts: list[str]) -> list[tuple[list[float]]]:
        windows = [
            (text_index, window)
            for text_index, text in enumerate(texts)
            for window in self._windows(text)
        ]
        windows.sort(key=lambda entry: -len(entry[1]))
        scores = np.zeros((len(texts), len(self._frames)))
        start = 0
        while start < len(windows):
            padded_length = len(windows[start][1]) + max(
                template.size for template in self._frames
            )
            stop = start + max(1, self._tokens_per_call // padded_length)
            text_indices, premises = zip(*windows[start:stop], strict=True)
            np.maximum.at(scores, list(text_indices), self._score(premises))
            start = stop
        return [(row,) for row in scores.tolist()]

    def _windows(self, text: str) -> list[list[int]]:
        token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        overlap = self._window // 4
        starts = range(0, max(1, len(token_ids) - overlap), self._window - overlap)
        return [token_ids[start : start + self._window] for start in starts]

    def _score(self, premises: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(premise) for premise in premises])
        flat_premises = np.array(
            [token for premise in premises for token in premise], dtype=np.int64
        )
        input_names = [model_input.name for model_input in self._session.get_inputs()]
        margins = []
        for template in self._frames:
            inputs = template.fill(flat_premises, lengths, self._padding)
            logits = self._session.run(
                None, {name: inputs[name] for name in input_names}
            )[0].astype(np.float64)
            margins.append(logits[:, self._entailed] - logits[:, self._contradicted])
        return 0.5 * (1 + np.tanh(np.stack(margins, axis=1) / 2))


class _PairTemplate:
    """The tokens that surround the premise in an encoded pair: special tokens and the hypothesis."""

    def __init__(self, encoding):
        premise_indices = [
            index
            for index, sequence_id in enumerate(encoding.sequence_ids)
            if sequence_id == 0
        ]
        self._before = encoding.ids[: premise_indices[0]]
        self._after = encoding.ids[premise_indices[-1] + 1 :]
        self._types_after = encoding.type_ids[premise_indices[-1] + 1 :]
        self.size = len(self._before) + len(self._after)

    def fill(
        self, flat_premises: np.ndarray, lengths: np.ndarray, pad_id: int
    ) -> dict[str, np.ndarray]:
        """Build padded model inputs from the concatenated premise token ids and the length of each premise."""
        offset = np.arange(self.size + lengths.max()) - len(self._before)
        premise_ends = lengths[:, None]
        mask = offset < premise_ends + len(self._after)
        input_ids = np.full(mask.shape, pad_id, dtype=np.int64)
        type_ids = np.zeros(mask.shape, dtype=np.int64)
        input_ids[:, : len(self._before)] = self._before
        input_ids[(offset >= 0) & (offset < premise_ends)] = flat_premises
        input_ids[mask & (offset >= premise_ends)] = np.tile(self._after, len(lengths))
        type_ids[mask & (offset >= premise_ends)] = np.tile(
            self._types_after, len(lengths)
        )
        return {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": type_ids,
        }
