SELECT * FROM $weather WHERE date BETWEEN DATE '2025-06-28' AND DATE '2025-07-02'
