"""Training and inference for the default model, its explainer and the fraud detector."""
