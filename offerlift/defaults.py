"""Default parameters of the campaign study.

These are the values the original analysis used; every operator takes them as arguments.
"""

# Channels an offer can use, in the order of the one-hot columns.
KNOWN_CHANNELS = ("web", "email", "mobile", "social")

# Age written on incomplete profiles instead of a real age.
AGE_SENTINEL = 118.0

# Label given to a missing gender after cleaning.
UNKNOWN_GENDER = "unknown"

# Outcome horizons in days after a wave.
HORIZONS = (3, 4, 5, 7, 10)

# Horizon of the main net-spend target.
TARGET_HORIZON = 7

# Waves used for training; every other wave is a test wave.
TRAIN_WAVES = (0.0, 7.0, 14.0)

# Fill values for model features.
RECENCY_FILL = 30.0
RATE_FILL = -1.0
LIMIT_FILL = 0.0

# Event kinds as written in the log.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
EVENT_KINDS = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)

# Right-closed age bands (a, b] and their labels.
AGE_EDGES = (17.0, 30.0, 45.0, 60.0, 75.0, 110.0)
AGE_LABELS = ("(17,30]", "(30,45]", "(45,60]", "(60,75]", "(75,110]")

# Right-closed credit-limit bands and their labels.
LIMIT_EDGES = (0.0, 30000.0, 50000.0, 80000.0, 100000.0, 120000.0, 1e9)
LIMIT_LABELS = (
    "(0,30000]",
    "(30000,50000]",
    "(50000,80000]",
    "(80000,100000]",
    "(100000,120000]",
    "(120000,1e9]",
)
MISSING_BAND = "missing"

# Generations by birth year: upper bounds (inclusive) and names; later years are the last name.
GENERATION_YEAR = 2018
GENERATION_BOUNDS = ((1964, "boomer"), (1980, "gen_x"), (1996, "millennial"))
GENERATION_LAST = "gen_z"

# Bootstrap settings.
BOOTSTRAP_REPLICATES = 2000
BOOTSTRAP_SEED = 42
BOOTSTRAP_GROUPS = 65_536

# Forests behind the uplift and response models.
FOREST = dict(numTrees=100, maxDepth=8, minInstancesPerNode=20, subsamplingRate=0.8, featureSubsetStrategy="onethird", seed=42)

# Largest catalogue that is broadcast; beyond it, joins shuffle.
MAX_CATALOGUE_ROWS = 100_000
