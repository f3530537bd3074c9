"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), and LSH band keys."""

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

FEATURES_PER_CHUNK = 512


class WeightedMinHashSampler:
    """Draws samples whose collision probability is the Jaccard similarity of two weighted sets.

    Each sample needs, per feature, ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from U(0, 1).
    They are read from four seeded lookup tables, indexed by the four 16-bit parts of the feature's
    64-bit hash; ``c`` is the sum of two exponential draws.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        table_size = 2**16 + n_samples
        draws = (
            rng.gamma(2.0, size=table_size),
            rng.random(table_size),
            *rng.exponential(1, (2, table_size)),
        )
        self.tables = [
            sliding_window_view(draw.astype(np.float32), n_samples) for draw in draws
        ]
        self.n_samples = n_samples

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one row per sample: the selected feature and its quantized log weight ``t``."""
        table_indices = np.ascontiguousarray(features, "<u8").view("<u2").reshape(-1, 4)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        sample_indices = np.arange(self.n_samples)
        min_log_a = np.full(self.n_samples, np.inf)
        samples = np.zeros((self.n_samples, 2), np.int64)
        for start in range(0, len(features), FEATURES_PER_CHUNK):
            chunk = slice(start, start + FEATURES_PER_CHUNK)
            r, beta, c1, c2 = (
                table[indices]
                for table, indices in zip(self.tables, table_indices[chunk].T)
            )
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = np.log(c1 + c2) - r * (t - beta + 1)
            min_indices = log_a.argmin(axis=0)
            is_new_min = log_a[min_indices, sample_indices] < min_log_a
            min_log_a[is_new_min] = log_a[min_indices, sample_indices][is_new_min]
            samples[is_new_min, 0] = features[chunk].view(np.int64)[min_indices][
                is_new_min
            ]
            samples[is_new_min, 1] = t[min_indices, sample_indices][is_new_min]
        return samples


def compute_band_keys(samples: np.ndarray, n_bands: int) -> list[int]:
    """Hash each LSH band to a 63-bit key. Keys match when all samples in that band match."""
    bands = enumerate(samples.reshape(n_bands, -1))
    return [
        xxhash.xxh3_64_intdigest(band.tobytes(), seed=band_index) >> 1
        for band_index, band in bands
    ]
