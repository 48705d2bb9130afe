"""Preparation of text corpora for language-model training: filtering, de-duplication, scoring,
mixing, packing, sharding and archives, each as Spark jobs over tables of documents."""
