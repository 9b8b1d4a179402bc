"""Models fitted and scored as Spark jobs: the recurrent window encoder, boosted
trees per target, quantile boosting and the bundle that stores them."""
