WITH payments AS (SELECT payment_id, list_value(*COLUMNS('^v[0-9]+$')) AS features FROM card_payments),
cells AS (
    SELECT
        payment_id,
        generate_subscripts(features, 1)::INTEGER AS pos,
        unnest(features) AS v,
        list_max(features) AS top
    FROM payments
    WHERE len([value FOR value IN features IF isfinite(value)]) = 28
),
summed AS (SELECT *, sum(exp(v - top)) OVER (PARTITION BY payment_id) AS total FROM cells)
SELECT
    payment_id,
    pos,
    exp(v - top) / total AS softmax,
    v - top - ln(total) AS log_softmax,
    greatest(v, 0) AS relu,
    least(relu, 6) AS relu6,
    1 / (1 + exp(-v)) AS sigmoid,
    tanh(v) AS tanh,
    v * sigmoid AS swish,
    if(v > 0, v, exp(v) - 1) AS elu,
    if(v > 0, v, 0.01 * v) AS lrelu,
    if(v > 0, 1.0507009873554805 * v, 1.7580993408473766 * (exp(v) - 1)) AS selu
FROM summed
