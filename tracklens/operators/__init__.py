"""DataFrame-to-DataFrame building blocks used by the jobs: funnels, activity intervals,
location enrichment, audiences, ranking, nearest neighbours, skew salting and joins."""
