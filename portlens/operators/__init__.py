"""DataFrame-in, DataFrame-out operators over entity/item-set tables."""
