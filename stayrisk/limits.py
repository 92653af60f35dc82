"""Size thresholds for selecting execution strategies. They affect how a result is computed, not which rows it contains.

They are read at call time, so an application can tune them for its cluster.
"""

# A summary or lookup table within both limits is held in memory and broadcast.
SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 32 * 2**20

# Maximum number of keys broadcast to filter a large table without shuffling it.
BROADCAST_KEYS = 2_000_000

# Columns with at most this many distinct values use a map literal for lookups instead of a join.
INLINE_LEVELS = 2000

# Number of salts used to spread a skewed join key across reducers.
JOIN_SALTS = 1024

# Target rows per range partition, and maximum number of range partitions, for ordered computations.
ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 50_000

# Maximum tree nodes per broadcast; larger ensembles are scored in multiple passes.
BROADCAST_NODES = 2_000_000

# Maximum concurrent steps per call, such as cross-validation folds. Lower it if their caches compete for memory.
CONCURRENT_STEPS = 16

# Maximum number of features for fitting a linear model.
MAX_MODEL_FEATURES = 1_000_000

# Minimum rows and maximum features for fitting a regularization path jointly, with shared passes over the data.
# The feature limit ensures that a features-by-features matrix fits in one task.
JOINT_FIT_ROWS = 5000
JOINT_FIT_MAX_FEATURES = 3000

# Minimum rows per feature for a single fit on leaf features to use the joint solver; below this, setup costs dominate.
JOINT_FIT_ROWS_PER_FEATURE = 100

# Minimum number of learning rates for a boosting grid to share passes; a shared pass costs several regular passes.
JOINT_BOOSTING_RATES = 4

# With at least this many rows, boosting rarely plateaus by chance, so fits with low learning rates skip ensemble sizes
# that would be too small.
STABLE_BOOSTING_ROWS = 50_000

# Minimum rows for training deep forests subtree by subtree. The split rules are the same but the random draws differ,
# so this threshold does affect the resulting trees.
DEEP_FOREST_ROWS = 10_000

# Maximum sampled training rows at a node for its subtree to be built in a single task.
BRANCH_ROWS = 100_000

# Nearest-neighbour search: points per cell, cells per region split, and points on each side of a block comparison.
CELL_POINTS = 32_000
CELLS_PER_CUT = 512
BLOCK_POINTS = 100_000
