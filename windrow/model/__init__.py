"""The neural network, its table serialization, and inference, evaluation and diagnostic jobs."""
