-- The AUC as an aggregate of target and midrank, by the Mann-Whitney identity.
(sum(target * midrank) - sum(target) * (sum(target) + 1) / 2)
/ nullif(sum(target) * sum(1 - target), 0)
