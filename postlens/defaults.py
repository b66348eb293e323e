"""Default settings, which can be overridden through job parameters."""

LANGUAGE = "tr"
PERIOD = "2020-01"
SEED = 42

# Archive days processed by the text record jobs by default.
RECORD_DAYS = ("02", "06", "08", "10", "13", "17", "18", "23", "25", "28")
ALL_HOURS = tuple(f"{hour:02d}" for hour in range(24))

FEATURE_SIZE = 768
TRAIN_SHARE = 0.75
VALIDATION_SHARE = 0.2

# Hyperparameter grid: regularisation strengths, iteration limits and decision thresholds.
REG_PARAMS = (0.1, 0.01, 0.001)
MAX_ITERS = (50000, 100000)
THRESHOLDS = (0.5, 0.7, 0.9)
