"""Credit default risk features, models, scores and explanations, built from applications and six history tables."""
