"""Defaults of the training job and of the data format."""

# Largest feature index of the term dictionary; index 0 is the bias.
DIMENSION = 47236
# Number of weights of a full model: the bias plus one per feature index.
MODEL_LENGTH = DIMENSION + 1

# Positive topic of the default one-versus-rest task.
TOPIC = "CCAT"
# Regularization strength.
LAMBDA = 1e-5
# Share of the training shard held out for validation.
VALIDATION_SHARE = 0.1
# Training-set size used by the default batch-size rule when none is counted.
TRAIN_SIZE = 23149
# Two-window early stopping: window length and threshold.
WINDOW = 20
EPSILON = 0.01
# Default workers and examples per worker per epoch.
N_WORKERS = 4
SUBSET_SIZE = 1000
MAX_EPOCHS = 1000
# Seed of the reproducible hash draws used for splits and mini-batches.
SEED = 42


def learning_rate(batch_size: float) -> float:
    """Default step size: 0.3 scaled by batch size / 500, clamped to [1, 3]."""
    return 0.3 * max(1.0, min(3.0, batch_size / 500.0))


def batch_fraction(batch_size: float, n_train: int) -> float:
    """Bernoulli sampling fraction giving an expected batch of batch_size rows."""
    if n_train <= 0:
        return 1.0
    return min(1.0, batch_size / n_train)
