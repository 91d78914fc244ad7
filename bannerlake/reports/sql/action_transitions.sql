SELECT from_label, to_label, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share
FROM (SELECT unnest(label_list) AS from_label, unnest(label_list[2:]) AS to_label FROM labelled_actions)
GROUP BY from_label, to_label
