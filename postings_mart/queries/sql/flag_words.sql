-- The truth value of each spelling.
MAP {'true': true, 't': true, 'yes': true, 'y': true, 'on': true, '1': true,
     'false': false, 'f': false, 'no': false, 'n': false, 'off': false, '0': false}
