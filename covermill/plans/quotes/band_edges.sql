-- Every reporting band with its lower edge.
SELECT dimension, unnest(edges) AS edge, unnest(labels) || unit AS category
FROM (VALUES
    ('driver_band', [17.999, 21.999, 30.999, 50.999], ['18-21', '22-30', '31-50', '>50'], ' ans'),
    ('vehicle_band', [0, 5.999, 10.999, 15.999, 20.999],
     ['0-5', '6-10', '11-15', '16-20', '>20'], ' ans'),
    ('licence_band', [0, 1.999, 3.999, 5.999, 10.999, 13.999, 20.999, 30.999, 40.999, 50.999],
     ['0-1', '2-3', '4-5', '6-10', '11-13', '14-20', '21-30', '31-40', '41-50', '>50'], ' ans'),
    ('claims_band', [0, 1, 2], ['0', '1', '2+'], ''),
    ('crm_band', [0, 0.51, 0.61, 0.71, 0.81, 0.91, 1, 1.01],
     ['0.5', '0.51-0.6', '0.61-0.7', '0.71-0.8', '0.81-0.9', '0.91-0.99', '1', '1+'], '')
) AS bands(dimension, edges, labels, unit)
