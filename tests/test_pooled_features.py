import tracemalloc

import numpy as np

from sluicebox.operators.media import images


def test_pooled_features_bound_peak_memory_on_large_batch(monkeypatch):
    monkeypatch.setattr(images, "numpy_column", lambda compute, *_: compute)
    extract_features = images.pooled_features(32)
    rng = np.random.default_rng(0)
    rasters = np.array([rng.bytes(32 * 32 * 3) for _ in range(1000)], object)
    tracemalloc.start()
    features, (_, peak) = extract_features(rasters), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        features.shape == (1000, 44)
        and np.array_equal(features[-1:], extract_features(rasters[-1:]))
        and peak < 30_000_000
    )
