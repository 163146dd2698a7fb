"""Heart risk jobs: exploring patient records, training the classifier and scoring uploads."""
