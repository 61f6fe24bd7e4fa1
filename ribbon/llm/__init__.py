"""Preparation of language-model training text: filtering, near duplicates,
decontamination, private data, packing and sharding, each as a Spark job."""
