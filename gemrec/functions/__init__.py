"""Column expressions: signatures, distances, z-scores, split hashing."""

from gemrec.functions.expressions import (
    NULL_THEME_LABEL,
    NUMERIC_FEATURES,
    SIGNATURE_COLUMNS,
    clean_double,
    edit_distance,
    euclidean,
    id_hash,
    index_label,
    signature,
    split_bucket,
    zscore,
)

__all__ = [
    "NULL_THEME_LABEL",
    "NUMERIC_FEATURES",
    "SIGNATURE_COLUMNS",
    "clean_double",
    "edit_distance",
    "euclidean",
    "id_hash",
    "index_label",
    "signature",
    "split_bucket",
    "zscore",
]
