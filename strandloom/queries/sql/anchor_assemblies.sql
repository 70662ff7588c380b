SELECT * FROM anchors
