"""Label photos with a pretrained ONNX vision model."""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column

from postlake.models.interface import Labeller, python_labeller
from postlake.models.linear import logistic
from postlake.objectstore import ObjectStore

# Per-channel mean and standard deviation for normalising input to models trained on ImageNet.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def decode_with_pillow(body: bytes) -> np.ndarray | None:
    """Decode image bytes to RGB pixels, or None if unreadable. Requires Pillow on executors."""
    from PIL import Image

    try:
        return np.asarray(Image.open(io.BytesIO(body)).convert("RGB"))
    except (OSError, ValueError, Image.DecompressionBombError):
        return None


def _spark_image_pixels(image: dict) -> np.ndarray | None:
    """Convert a greyscale, BGR or BGRA record from Spark's image data source to RGB pixels."""
    if image["height"] < 1:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels[:, :, 2::-1] if image["nChannels"] > 1 else pixels.repeat(3, axis=2)


@lru_cache(maxsize=1024)
def _spans(length: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the input rows for each of ``side`` output rows."""
    edges = np.arange(side + 1) * length // side
    return edges[:-1], np.diff(edges)[:, None, None]


def _resize(pixels: np.ndarray, side: int) -> np.ndarray:
    """Resize to a square, averaging pixels to downsample and repeating them to upsample."""
    for _ in range(2):
        starts, sizes = _spans(len(pixels), side)
        if len(pixels) > side:
            pixels = np.add.reduceat(pixels, starts, dtype=np.float64) / sizes
        else:
            pixels = pixels.take(starts, axis=0)
        pixels = pixels.swapaxes(0, 1)
    return pixels


@dataclass(frozen=True)
class OnnxModel:
    """A network that maps a batch of ``3 x side x side`` RGB images to one logit per label.

    ``uri`` must include a scheme and point to shared storage; each task loads the model once.
    Predictions contain the labels that score at least ``min_score``, using softmax or, for a
    ``multi_label`` model, a per-label sigmoid. Requires ONNX Runtime on executors.
    """

    uri: str
    descriptions: Sequence[str | None]
    side: int = 224
    mean: Sequence[float] = IMAGENET_MEAN
    std: Sequence[float] = IMAGENET_STD
    multi_label: bool = False
    min_score: float = 0.1

    def labeller(self, decode: Callable = decode_with_pillow) -> Labeller:
        """Return a labeller for encoded image bytes, for use in jobs such as enrich."""
        return python_labeller(lambda: self._load(decode))

    def detect_decoded(self, image: Column) -> Column:
        """Label a column from Spark's image data source, which decodes JPEG, PNG, GIF and BMP."""
        return self.labeller(_spark_image_pixels)(image)

    def _load(self, decode: Callable) -> Callable[[list], list]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        folder, _, name = self.uri.rpartition("/")
        session = onnxruntime.InferenceSession(ObjectStore(folder).read(name), options)

        def label_images(images: list) -> list:
            decoded = map(decode, images)
            resized = [
                None if pixels is None else _resize(pixels, self.side)
                for pixels in decoded
            ]
            readable = [pixels for pixels in resized if pixels is not None]
            if not readable:
                return resized
            logits = session.run(
                None, {session.get_inputs()[0].name: self._prepare(readable)}
            )[0]
            predictions = self._answers(logits)
            return [None if pixels is None else next(predictions) for pixels in resized]

        return label_images

    def _prepare(self, images: list[np.ndarray]) -> np.ndarray:
        nchw_batch = np.array(
            [pixels.transpose(2, 0, 1) for pixels in images], np.float64
        )
        mean, std = (np.reshape(values, (-1, 1, 1)) for values in (self.mean, self.std))
        return ((nchw_batch / 255 - mean) / std).astype(np.float32)

    def _answers(self, logits: np.ndarray) -> Iterator[list[tuple]]:
        logits = logits.astype(np.float64)
        if self.multi_label:
            scores = logistic(logits)
        else:
            scores = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        rankings = np.argsort(-scores, axis=1, kind="stable")
        counts = np.count_nonzero(scores >= self.min_score, axis=1)
        for row, ranked_ids, count in zip(scores, rankings, counts):
            top_ids = ranked_ids[:count]
            total = row[top_ids].sum()
            yield [
                (self.descriptions[index], row[index], row[index] / total)
                for index in top_ids
            ]
