"""Knowledge base search jobs: corpus maintenance, indexing, retrieval and benchmarks."""
