"""Default study settings. Every entry point lets the caller override them."""

# Feature counts to sweep and their cross-validation settings.
FEATURE_COUNTS = (10, 50, 100, 500, 1000, 5000, 10000)
N_FOLDS = 5
N_REPEATS = 2
TRIAL_ROWS = 25
TARGET_COLUMN = "Class"
SEED = 42

# The four classifiers under comparison and their hyperparameters.
MODEL_NAMES = ("naive_bayes", "random_forest", "linear_svm", "perceptron")
SMOOTHING = 1.0
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 32
MAX_ITERATIONS = 100
HIDDEN_LAYERS = (5, 4)
PERCEPTRON_BLOCK_SIZE = 128
PERCEPTRON_SEED = 1234

# The six evaluation metrics, in report order. Higher is better for all of them.
METRICS = (
    "auc",
    "specificity",
    "weighted_precision",
    "weighted_recall",
    "accuracy",
    "f1",
)
