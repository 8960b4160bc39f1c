"""The manually maintained catalog of labels and pairings, and the datasets derived solely from it."""
