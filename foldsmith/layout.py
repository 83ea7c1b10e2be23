"""Column names shared by all tables."""

ID = "id_code"
LABEL = "target"
IS_TRAIN = "is_train"
PREDICTION = "prediction"

# Name of the id column in source and exported CSV files.
CSV_ID = "ID_code"

# Deduplication order: among source rows with the same id, the one that sorts last is current.
LINE_ORDER = ("written_at", "file_name", "line_no")

# Identifier, label, lineage and label-derived columns.
NON_FEATURE_COLUMNS = (
    ID,
    LABEL,
    IS_TRAIN,
    *LINE_ORDER,
    PREDICTION,
    "train_prediction",
    "error",
    "abs_error",
    "high_error",
    "stratum",
    "pinned",
    "fold",
)

# Feature columns of a source file, in file order.
RAW_FEATURES = tuple(f"var_{i}" for i in range(200))

# Features used to build group statistics and pairwise interactions.
TOP_FEATURES = tuple(
    f"var_{i}" for i in (6, 12, 22, 33, 34, 53, 68, 81, 99, 108, 126, 139, 174)
)
