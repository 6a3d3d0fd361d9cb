"""DuckDB reference queries for the outputs of the resumable pipeline."""

from itertools import product

from segmentry.plans.properties.exploration_sql import WITH_EXPLORATION
from segmentry.plans.properties.modelling_sql import feature_ctes

_WITH_STAGES = f"{WITH_EXPLORATION}, {feature_ctes()}"
_STAGE_STATS = """count(*) AS n_rows, min(transaction_id) AS min_transaction_id,
    max(transaction_id) AS max_transaction_id"""
_SPLIT_STATS = " ".join(
    f"UNION ALL SELECT '{stage}', '{split}', {_STAGE_STATS} FROM {stage} WHERE split = '{split}'"
    for stage, split in product(
        ["exploration", "features", "matrix"], ["train", "validate", "test"]
    )
)

RUN_ACQUIRE_AND_PREPARE = f"""{_WITH_STAGES}
SELECT 'snapshot' AS stage, 'all' AS split, {_STAGE_STATS} FROM snapshot {_SPLIT_STATS}
"""

MODEL_MATRIX_WITH_TARGET = f"""{_WITH_STAGES}
SELECT matrix.*, logerror FROM matrix JOIN features USING (transaction_id)
"""
