"""Train, persist, analyse and monitor the fraud model: k-means over scaled window features."""
