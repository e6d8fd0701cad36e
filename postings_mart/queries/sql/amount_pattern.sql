-- An amount of money, capturing its figure.
'£?[\s\pZ]?((?:\d{1,3}(?:[, ]\d{3})+|\d+)k?)'
