"""Factor models: the model type, ALS training presets and versioned model storage."""
