"""Size thresholds that control how work is partitioned. They do not affect results, apart from rounding in sums."""

# Intermediate results with a measured size up to this are broadcast; larger ones are shuffled.
BROADCAST_BYTES = 16 << 20

# Broadcast threshold for the edges of a graph traversal, where one broadcast is reused at every depth.
WALK_BROADCAST_BYTES = 64 << 20

# Maximum bits in a Bloom filter, which is broadcast regardless of how many values it holds.
FILTER_BITS = 1 << 26

# Approximate maximum rows per side under one shuffle key in a many-to-many join.
TILE_ROWS = 1_000

# Groups up to this size are compared pairwise; larger groups use a sweep or an index.
SMALL_GROUP = 500

# Maximum services, and policyholder links, stored inline on a claim; longer lists require a join.
MAX_LISTED_ITEMS = 16

# A connected component with up to this many edges is processed in a single task.
TASK_EDGES = 500_000

# Up to this many bitmaps of claims that may be reachable from each other are merged in a single task.
TASK_BITMAPS = 50_000

# A two-hop search streams tiles of up to about this many claims through a single task.
MAX_STREAMED_ROWS = 10_000_000

# A step that shuffles more bitmap bytes than this runs in multiple passes to limit peak disk usage.
BYTES_PER_PASS = 8 << 30

# A node with a higher degree than this is a hub, whose neighbourhood is expanded only once.
HUB_DEGREE = 1_000

# A range sweep splits its sorted rows into at most MAX_SLABS range partitions of about this many rows.
SLAB_ROWS = 4_000_000
MAX_SLABS = 4_096

# Rows per task for a sweep that keeps per-day state.
SWEEP_ROWS = 20_000

# Target bucket size for a keyed table. Lookups of up to LOOKUP_KEYS keys use an IN-list filter.
BUCKET_BYTES = 256 << 20
LOOKUP_KEYS = 1_000

# Above this many rows, a search from a few seed claims first filters the table to their neighbourhood.
LARGE_TABLE_ROWS = 1_000_000
