{vectors},
{centroid_body}
SELECT label, class::INTEGER AS class, n_rows::BIGINT AS n_rows, c AS centroid FROM cent
