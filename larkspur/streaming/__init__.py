"""Incremental updates to scores, features and catalogues as files arrive. Every stream resumes from its checkpoint."""
