"""The results of :mod:`roadpulse.plans.splitting` that are fixed row by row, stated in DuckDB's SQL."""


def uniform_hash_sql(salt: str, keys: str = "reading_id") -> str:
    return f"(('0x' || md5(concat_ws('|', '42|{salt}', {keys}))[1:8])::BIGINT / 4294967296)"


def split_label_sql(test_fraction: float) -> str:
    return f"CASE WHEN {uniform_hash_sql('split')} < {test_fraction} THEN 'test' ELSE 'train' END"


TRAIN_TEST_SPLIT_STABLE = f"""
SELECT reading_id, {uniform_hash_sql("split")} AS draw, {split_label_sql(0.2)} AS split_20, {split_label_sql(0.3)} AS split_30
FROM readings
"""

FOLDS_CONTIGUOUS = """
SELECT reading_id, date_time, (ntile(5) OVER (ORDER BY date_time NULLS LAST, reading_id))::INT AS fold
FROM readings
"""
