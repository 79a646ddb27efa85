"""Default parameters for filtering, ranking and recommendations."""

# Minimum number of ratings for a book to be included in rankings and recommendations.
MIN_RATINGS = 5

# PageRank: reset probability, number of iterations and number of top results to save.
RESET_PROBABILITY = 0.15
ITERATIONS = 5
TOP_N = 100

# Recommendations: neighbours per user, minimum neighbour ratings per book, books per list.
NEIGHBOURS = 20
MIN_SUPPORT = 2
LIST_LENGTH = 15

# Number of target users to select when none are specified.
TARGETS = 10

SEED = 42
