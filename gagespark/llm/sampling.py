"""Bounded-size sampling for choosing initial cluster centres."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64


def sample_by_id(df: DataFrame, id_col: str, sample_size: int, n_rows: int) -> pa.Table:
    """Sample up to `sample_size` rows from a DataFrame of about `n_rows` rows with a unique `id_col`.

    The sample and its order are deterministic. Rows are prefiltered by hash, since otherwise every task
    would return a full-size sample.
    """
    candidates = df.where(
        pmod(xxhash64(id_col), max(1, n_rows // (4 * sample_size))) == 0
    )
    return candidates.orderBy(xxhash64(id_col)).limit(sample_size).toArrow()
